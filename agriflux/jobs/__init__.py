"""Ready-made jobs over the standard tables.

Every job is a function of ``(spark, tables_dir)``: it reads the tables it needs from
``tables_dir`` (``<name>.parquet`` each), builds one lazy plan and returns its DataFrame.
Jobs that publish or record something write under a fresh folder in the shared
``spark.checkpoint.dir`` and return what they wrote, read back.

Where a job's result can be stated in plain SQL, the job's module carries that statement as
a constant ending in ``_SQL`` (DuckDB dialect, over views named after the tables); the tests
compare the job with it.
"""
