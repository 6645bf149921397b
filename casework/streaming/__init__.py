"""Structured Streaming versions of the jobs that keep tables current as feeds arrive."""
