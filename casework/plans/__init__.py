"""The case analytics, integrity and maintenance jobs, composed from the operators."""
