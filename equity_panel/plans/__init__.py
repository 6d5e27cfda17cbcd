"""Pipelines: the full refresh, publishing, and incremental maintenance."""
