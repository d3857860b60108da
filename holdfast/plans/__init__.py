"""Batch jobs that chain sources, operators and models and commit their results to a folder."""
