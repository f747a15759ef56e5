"""Readers for the click tables, file streams and message topics."""
