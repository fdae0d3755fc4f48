"""Structured Streaming operators, sinks and runners over the record log."""
