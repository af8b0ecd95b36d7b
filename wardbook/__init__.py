"""wardbook: warehouse loading and reporting jobs for hospital data on Spark.

The package is organised by role:

* ``sources``   - declared table schemas, Parquet/JDBC/workbook readers and sinks.
* ``functions`` - column expressions shared by many jobs (text cleaning,
  durations, number parsing, date arithmetic).
* ``operators`` - DataFrame-to-DataFrame building blocks: change capture,
  upserts, type-2 dimensions, surrogate keys, as-of joins, ranking,
  decoding of coded form answers, data-quality counts, graph closures.
* ``plans``     - the warehouse jobs themselves, each a function of
  ``(spark, base_dir)`` returning the DataFrame the job loads.
* ``streaming`` - the incremental (Structured Streaming) variants.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
