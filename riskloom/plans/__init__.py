"""Batch jobs that compose operators between a source and a sink and are safe to rerun."""
