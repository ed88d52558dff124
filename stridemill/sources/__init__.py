"""Readers and writers for the tables, files and logs shared between jobs."""
