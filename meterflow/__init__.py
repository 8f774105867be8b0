"""meterflow: smart-plug energy analytics on Apache Spark.

Readings arrive as CSV exports, topic records or JSON documents. The package
types them, averages work and load per plug and across the fleet, summarises
any grouped measurement, and writes results back as documents -- all as
DataFrame and Structured Streaming operators that run unchanged from a laptop
to a large cluster.

Layout:
  functions/  column expressions (field typing, JSON arrays, normal CDF)
  operators/  DataFrame -> DataFrame building blocks
  sources/    tables, CSV exports, file-backed topics and document stores
  streaming/  Structured Streaming jobs (ingest, continuous aggregates)
  plans/      complete jobs, one function of (spark, tables_dir) per job
"""

__version__ = "0.1.0"
