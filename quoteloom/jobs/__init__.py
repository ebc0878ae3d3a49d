"""Batch jobs. Each takes its sources and sinks as arguments, writes its output and raises on failure."""
