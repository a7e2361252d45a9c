"""Query plan utilities: size estimation, skew detection and result reuse."""
