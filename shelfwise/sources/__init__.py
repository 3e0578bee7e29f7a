"""Readers and writers for the star schema and the flat order table."""
