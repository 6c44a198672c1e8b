"""Jobs built from the operators: silver and warehouse tables, the daily
stages, the feed jobs, and reports over the warehouse."""
