"""Jobs: each public function takes ``(spark, tables_dir)`` and returns its result DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per topic dump or side table. Transforms that the jobs
are built from take and return DataFrames, so the same code serves batch and streaming runs.
"""
