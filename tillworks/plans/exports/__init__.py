"""Exports to files and catalog tables. Each job returns data read back from its output."""
