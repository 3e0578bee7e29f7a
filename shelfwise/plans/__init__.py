"""Jobs that load tables from a folder, run operators and publish results."""
