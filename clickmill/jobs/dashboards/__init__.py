"""Streaming metrics on user actions, and the batch jobs that reconcile and backfill them."""
