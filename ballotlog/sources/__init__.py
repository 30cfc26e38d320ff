"""Sources and sinks: archives, raw files, text encodings and stored tables."""
