"""End-to-end pipelines: the batch branch, the streaming branch, the daily run of both, and incremental loads."""
