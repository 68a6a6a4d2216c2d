"""Data sources and sinks: input tables, topics, the metric store and output tables."""
