"""Structured Streaming versions of the load: files are rated as they arrive."""
