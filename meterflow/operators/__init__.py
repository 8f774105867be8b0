"""DataFrame -> DataFrame operators. They compose with ``DataFrame.transform`` and
work on streaming frames wherever Spark allows the underlying operation."""
