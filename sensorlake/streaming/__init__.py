"""Structured Streaming jobs over arriving points and export files."""
