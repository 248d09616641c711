"""Jobs that write: ingest, incremental metrics, table upkeep and the full run."""
