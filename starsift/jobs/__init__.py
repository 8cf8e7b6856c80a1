"""Batch job entry points. Each job reads its input from storage and publishes its output."""
