"""Business jobs.  Every public ``name(spark, tables_dir)`` reads the table folder and
returns its result as a DataFrame; the pure transforms they are built from take
DataFrames and can be reused on any source."""
