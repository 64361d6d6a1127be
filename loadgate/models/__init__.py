"""Lightweight ML models that impute, classify, flag and repair data where static rules cannot."""
