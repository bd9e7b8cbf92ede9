"""Structured Streaming jobs that keep staging, facts and history current."""
