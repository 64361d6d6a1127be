"""Load raw tabular data with Spark, validate every row, and store rejects with their reasons."""

from loadgate.operators.validation import Validation
from loadgate.sources.warehouse import Warehouse
from loadgate.spec import DatasetSpec, Field, Rule, Source, SpecError, Targets

__all__ = [
    "DatasetSpec",
    "Field",
    "Rule",
    "Source",
    "SpecError",
    "Targets",
    "Validation",
    "Warehouse",
]
