"""Structured Streaming jobs: moderation of arriving submissions, ingestion of
uploaded label files and running hourly request counts.

All three read a folder of Parquet files with a declared schema, keep their
progress in a checkpoint folder and write through ``foreachBatch`` into
partitions named after the micro-batch, so a replayed micro-batch replaces its
own output and a restart from the checkpoint neither adds nor loses rows.
"""
