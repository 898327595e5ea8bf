"""Continuous jobs over landed files, built on Structured Streaming."""
