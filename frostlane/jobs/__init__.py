"""Batch jobs for loads, merges, deletes, backups and report publishing.

Each job publishes all of its tables atomically to the given store and is safe to rerun after an
interruption. Its `query_` counterpart is a dry run: it runs the full job in a scratch store and
returns the job's report without modifying the source data.
"""
