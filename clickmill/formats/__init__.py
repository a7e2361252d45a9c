"""Message encoders and decoders. All work on both batch and streaming DataFrames."""
