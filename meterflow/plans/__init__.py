"""Complete jobs. Each public function takes ``(spark, tables_dir)``, reads the
tables it needs from that folder and returns the job's result as a DataFrame.
Jobs that write (documents, topics, checkpoints) do so below the session's
``spark.checkpoint.dir`` and return what they wrote, read back."""
