"""Readers and writers for landed files, the working zone and table storage."""
