"""SQL that states, in DuckDB's dialect, the final result of each stream job
(which must not depend on how the stream was cut into batches)."""
