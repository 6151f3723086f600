"""Readers and writers for the files, topics and tables that the jobs exchange."""
