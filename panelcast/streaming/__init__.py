"""Streaming and incremental jobs over arriving daily sales."""
