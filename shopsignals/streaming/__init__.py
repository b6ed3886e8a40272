"""Structured Streaming jobs over the shop's feeds.

Each job reads a folder of arriving Parquet files with a declared schema,
keeps its progress in a checkpoint folder (so a restart resumes where it
stopped), and writes either an exactly-once append sink or a table of changes
with one partition for each micro-batch (replaced when a batch is replayed
after a restart).
"""
