"""Reusable relational operators built from DataFrame joins, aggregates and windows."""
