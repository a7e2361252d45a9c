"""Jobs that process the tracking endpoint's raw access log."""
