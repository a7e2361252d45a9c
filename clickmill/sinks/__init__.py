"""Idempotent sinks that resolve columns by name and skip batches that are already committed."""
