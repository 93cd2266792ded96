"""Readers and writers for the files and tables that the jobs exchange."""
