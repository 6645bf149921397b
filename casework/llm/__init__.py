"""Operators that turn raw text corpora into training data, and the jobs that run them."""
