"""Readers and writers for input tables, CSV and text files, and job output directories."""
