"""Sinks: publish a load's tables as one set, append rows, append the load history."""
