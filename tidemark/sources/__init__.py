"""Readers: declared table schemas, text files with line numbers, streams, generated rows, topics."""
