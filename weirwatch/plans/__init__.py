"""Predefined queries over a directory of the plant's tables.

Each query takes (spark, data_dir) and returns a DataFrame. Queries that also write models,
reports, sinks or tables accept a `workspace` output directory. When a workspace is reused,
streams resume from their checkpoints, merges upsert into the existing table, and models and
reports are overwritten. If omitted, each run creates a workspace in the cluster's shared directory.
"""
