-- The DDL activity table once all firings have arrived.
SELECT * FROM $ingest_ddl_events
