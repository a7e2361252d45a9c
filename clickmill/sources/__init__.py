"""Source definitions that support batch and streaming reads."""
