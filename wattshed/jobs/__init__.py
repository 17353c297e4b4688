"""Batch jobs that load, maintain and benchmark tables. All are safe to rerun if interrupted."""
