"""Readers and writers for complaint input and output formats."""
