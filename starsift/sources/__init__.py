"""Readers and writers for the jobs' tables, datasets and reports."""
