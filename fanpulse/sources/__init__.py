"""Readers and writers: the raw feed, result files, tables and the tweet store."""
