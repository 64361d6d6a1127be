"""Build analytics tables from the keyless staging table: film catalogue, credits and history."""
