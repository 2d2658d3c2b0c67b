"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` and returns
a lazy DataFrame; the DataFrame-level builders beside them take input
DataFrames, so they can run on any source."""
