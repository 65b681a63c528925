"""Readers and writers for raw tables, CSV files, the warehouse and intermediate results."""
