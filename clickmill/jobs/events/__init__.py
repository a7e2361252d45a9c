"""Jobs that process the multi-type topic of semi-structured app events."""
