"""Structured Streaming jobs over the readings topic.

Every job keeps its position in a checkpoint folder. Jobs that write through
``foreachBatch`` write each micro-batch to a folder named by its batch id and
replace that folder when a batch is replayed, so a restart never adds a record
twice. Small per-batch state (a few rows per topic partition) is kept the same
way, versioned by batch id."""
