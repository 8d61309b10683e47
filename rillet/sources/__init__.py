"""Readers and writers: line tables, text files, message topics, sinks."""
