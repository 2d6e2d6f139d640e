"""strata: layered, incremental and versioned table pipelines on Apache Spark.

Subpackages:
  functions  column-level transforms (cleaning, vehicle counts, road classes, audit times)
  operators  relational, table-change, schema-evolution, catalog and history operators
  sources    batch readers and writers over files, folders and tables
  streaming  Structured Streaming sources, sinks, triggers and drift-aware ingestion
  plans      end-to-end jobs: the bronze/silver/gold pipeline and the reports over it
"""

__version__ = "0.1.0"
