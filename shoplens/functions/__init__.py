"""Column expressions shared by the jobs. All are built-in Spark SQL functions,
so they stay inside whole-stage code generation; the one exception is Unicode
NFC normalisation, which Spark does not offer and runs as an Arrow-batched
pandas UDF."""
