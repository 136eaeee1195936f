"""Structured Streaming forms of the collect, drive-time and website stages."""
