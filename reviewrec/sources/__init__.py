"""Readers and writers for input tables, CSV files, deliveries and stored results."""
