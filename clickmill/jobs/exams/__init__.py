"""Reports on exam results."""
