"""Readers of the input tables and stored pages, and the table and file sinks."""
