"""Structured Streaming utilities: checkpoints, event time, timers and incrementally updated metrics."""
