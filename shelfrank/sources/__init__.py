"""Data I/O: table schemas, CSV inputs, stage outputs and streaming tables."""
