"""Root cause analysis, reconciliation, repair and archiving of stored rejects."""
