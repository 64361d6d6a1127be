"""Data quality reports: validation results, rule dry runs, profiling and feed monitoring."""
