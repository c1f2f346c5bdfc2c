"""Structured Streaming jobs over incoming holds.

Each job stores its checkpoint and results under ``output_dir`` and returns the stored result.
Restarting with the same directory resumes from the checkpoint with exactly-once semantics. Holds
can arrive weeks late and none may be dropped, so no job sets a watermark. State therefore grows
with the number of holds. It is kept in Spark's RocksDB state store, where each batch looks up and
writes changelog entries for only its own keys.
"""
