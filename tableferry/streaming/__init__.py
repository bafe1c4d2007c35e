"""Structured Streaming micro-batch jobs with exactly-once writes across restarts."""
