"""Dashboard queries against the metric store: charts, change boards and logged requests."""
