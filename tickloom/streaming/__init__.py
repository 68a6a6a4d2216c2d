"""Structured Streaming jobs.

Each ``*_job`` function takes an input stream, a target and a checkpoint directory, and returns a
:class:`~tickloom.streaming.runner.StreamJob` that can run indefinitely or process the available
data and stop.
"""
