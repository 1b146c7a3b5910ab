"""Persistent tables that jobs load or merge new rows into.

Writes are atomic and idempotent. Each is committed with a single rename, so a job that fails
partway leaves the table unchanged, and repeating a write adds no duplicate rows.
"""
