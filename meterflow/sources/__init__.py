"""Where readings come from and where results go: Parquet tables, CSV exports,
topics (file-backed, or Kafka when its connector is on the classpath) and
document stores (JSON-lines folders)."""
