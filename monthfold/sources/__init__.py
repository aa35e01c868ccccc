"""Data sources and sinks: extracts, text files, scratch space and the store."""
