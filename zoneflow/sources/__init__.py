"""Readers and writers: input tables, the trip store, delivery folders, CSV files, result sinks."""
