"""Run each load step in isolation to debug why a row was staged or rejected."""
