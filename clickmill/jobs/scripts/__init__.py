"""Jobs defined by user-written streaming SQL scripts."""
