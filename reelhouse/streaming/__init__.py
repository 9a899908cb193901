"""Structured Streaming versions of the incremental catalog jobs.

Every job reads new Parquet files from a landing folder and writes each
micro-batch's output into its own ``batch_id=<n>`` folder with overwrite
semantics.  Spark's checkpoint (offset and commit logs) decides which input
a batch id holds, so a batch replayed after a failure rewrites exactly the
same folder: output is exactly-once across restarts.  Readers combine the
batch folders into the current result.
"""
