"""Jobs that process the product document stream."""
