"""Jobs that validate raw files and load them into tables."""
