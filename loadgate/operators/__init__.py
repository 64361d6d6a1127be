"""Dataset-agnostic DataFrame operators: validation checks and skew-resistant building blocks."""
