"""Structured Streaming versions of the feed and order jobs.

Sources are folders that an exporter appends files to; sinks are file sinks
or ``foreachBatch`` merges whose results are exactly-once across restarts
from the checkpoint.  State (reply ids, distinct records, distinct order
lines) is keyed and spread over the shuffle partitions; for large state
configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""
