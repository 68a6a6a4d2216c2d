"""Streaming plans that run on recorded topics and logs."""
