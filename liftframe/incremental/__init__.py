"""Incremental jobs that update tables by merging batches instead of running a full refresh."""
