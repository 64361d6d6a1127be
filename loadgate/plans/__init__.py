"""Batch jobs for loading, auditing and exporting data."""
