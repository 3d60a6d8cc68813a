"""Readers and writers for input tables, published datasets, scratch space and the source API."""
