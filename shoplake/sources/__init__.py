"""Sources and sinks: raw snapshots, dated lake layers, JDBC, the HTTP feed."""
