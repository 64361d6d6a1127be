"""Spec-driven ingestion for any dataset."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, struct, to_json, when

from loadgate.functions.json_text import get_member
from loadgate.operators.validation import Validation
from loadgate.plans.load import Load, LoadReport
from loadgate.sources.csv_files import (
    drop_header_records,
    read_records,
    source_name,
    with_source,
)
from loadgate.sources.location import Location
from loadgate.sources.store import Store
from loadgate.sources.uploads import UploadFolder, parse_json_records
from loadgate.spec import LENIENT, DatasetSpec, SpecError

UNREADABLE_FILE = "Unreadable file"


class MissingColumnsError(ValueError):
    """The source lacks columns that the spec requires."""


def read_spec(spark: SparkSession, path: str) -> DatasetSpec:
    """Read a YAML spec, resolving a relative source path against the spec's directory."""
    location = Location(spark, path)
    return resolve_source_path(
        DatasetSpec.from_yaml(location.read_text()), location.parent
    )


def resolve_source_path(spec: DatasetSpec, base_dir: Location) -> DatasetSpec:
    """Return the spec with any relative source path resolved against ``base_dir``."""
    if spec.source is None:
        return spec
    return replace(
        spec, source=replace(spec.source, path=str(base_dir / spec.source.path))
    )


def build_json_load(uploads: DataFrame, spec: DatasetSpec) -> Load:
    """Build a load for JSON array uploads. An unparseable file yields one reject with its text."""
    records = parse_json_records(uploads).select(
        "file_id",
        struct("source_file", "members", "unreadable_text").alias("_record"),
        *(get_member(col("members"), header).alias(header) for header in spec.headers),
    )
    members = col("_record.members")
    raw_file_payload = create_map(lit("file_text"), "_record.unreadable_text")
    validation = Validation(
        records, spec, defect=when(members.isNull(), UNREADABLE_FILE)
    )
    payload = to_json(coalesce(members, raw_file_payload))
    return Load(validation, col("_record.source_file"), payload, trace=("file_id",))


def build_source_load(spark: SparkSession, spec: DatasetSpec) -> Load:
    """Build a load for the spec's source files."""
    source = spec.source
    if source is None:
        raise SpecError(f"the spec of {spec.name} names no source")
    if source.format == "json":
        return build_json_load(
            UploadFolder(spark, source.path).texts("json_text"), spec
        )
    required_headers = spec.required_headers if spec.profile == LENIENT else []
    if source.format == "csv":
        records = drop_header_records(
            read_records(spark, source.path), required_headers
        )
        return Load.of_csv_records(records, spec, source_name())

    df = with_source(spark.read.parquet(source.path))
    if missing_headers := [
        header for header in required_headers if header not in df.columns
    ]:
        raise MissingColumnsError(
            f"{source.path} lacks the columns: {', '.join(missing_headers)}"
        )
    return Load.of_file_rows(df, spec)


def ingest_dataset(spec: DatasetSpec, store: Store) -> LoadReport:
    """Read a spec's source, validate every row and append to its staging and reject tables.

    If a file is missing a required column, the strict profile rejects all of that file's rows
    and the lenient profile fails the run.
    """
    return build_source_load(store.spark, spec).run(store)
