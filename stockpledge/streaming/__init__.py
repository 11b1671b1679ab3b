"""Structured Streaming versions of the order-line and commitment jobs.

Sources are folders that receive Parquet files as data lands (order lines in
load order, commitment versions in recording order). Every job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off,
and writes its sink so that a replayed micro-batch replaces, never adds to,
what it wrote before: file sinks are exactly-once by their commit log, and
``foreachBatch`` sinks write one partition per batch id with dynamic
partition overwrite.
"""
