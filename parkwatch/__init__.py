"""parkwatch: car-park occupancy and traffic-forecast analytics on Apache Spark.

Raw poll captures (parking snapshot JSON, 7-day forecast JSON, directions page HTML) are
turned into typed, append-only parking and forecast histories, with audits of rejected
feeds, unknown car-park regions and coverage, and analyses over those histories.

Sub-packages:

- ``sources``   declared schemas, table readers and writers (Parquet, CSV, partitioned tables)
- ``functions`` column expressions shared by the jobs (clock, text, rounding, payload checks)
- ``operators`` DataFrame-in, DataFrame-out transformations
- ``plans``     batch jobs composed from operators that write tables
- ``streaming`` Structured Streaming forms of the ingest and of the running aggregates
- ``jobs``      one callable per named query, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
