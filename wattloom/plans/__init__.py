"""Batch jobs that read a source, apply operators and update stored tables."""
