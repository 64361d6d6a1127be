"""Built-in datasets, each defined by a YAML spec in this package."""

from importlib.resources import files

from loadgate.spec import DatasetSpec


def load_packaged_spec(name: str) -> DatasetSpec:
    """Load the dataset spec from the packaged ``<name>.yaml`` file."""
    return DatasetSpec.from_yaml(
        files(__name__).joinpath(f"{name}.yaml").read_text("utf-8")
    )
