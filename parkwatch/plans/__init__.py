"""Batch jobs composed from the operators that write tables."""
