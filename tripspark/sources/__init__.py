"""Readers, writers and request parsing: the edges of every job."""
