"""Read CSV files using each file's own header, and write CSV in the same dialect."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    raise_error,
    replace,
    size,
    substring_index,
    try_url_decode,
    when,
)

from loadgate.functions.codegen import isolate_codegen
from loadgate.functions.csv_text import get_cell_by_name
from loadgate.session import configured
from loadgate.sources.csv_blocks import (
    TEXT_OPTIONS,
    number_lines,
    parse_lines,
    scan_records,
)
from loadgate.sources.csv_grammar import Grammar
from loadgate.sources.location import Location, generate_timestamped_name

logger = logging.getLogger(__name__)

# The column that holds the URL of each row's source file.
SOURCE_COLUMN = "_source_url"

# UTF-8 with a header; quotes are escaped by doubling, and surrounding whitespace is preserved.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_EXPORT_MARKER = "_EXPORT"
_DELIVERY_PARTITION_PREFIX = "/source_file="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def with_source(scan_df: DataFrame) -> DataFrame:
    """Add ``SOURCE_COLUMN`` to a file scan."""
    return scan_df.withColumn(SOURCE_COLUMN, col("_metadata.file_path"))


def source_path() -> Column:
    """Return each row's source file path, decoded from ``SOURCE_COLUMN``."""
    return _percent_decode(col(SOURCE_COLUMN))


def source_name() -> Column:
    """Return each row's delivery name, derived from ``SOURCE_COLUMN``.

    This is normally the source file path. For part files in a partition folder named
    ``source_file=<percent-encoded name>``, it is the decoded partition value.
    """
    url = col(SOURCE_COLUMN)
    partition_value = substring_index(
        substring_index(url, _DELIVERY_PARTITION_PREFIX, -1), "/", 1
    )
    name = replace(
        _percent_decode(_percent_decode(partition_value)), lit(_HIVE_DEFAULT_PARTITION)
    )
    return when(url.contains(_DELIVERY_PARTITION_PREFIX), name).otherwise(source_path())


def _scan_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Create a text scan of ``paths``, listing the files eagerly.

    By default Spark starts a listing task per subfolder, and each task reloads the whole Hadoop
    configuration. Parallelism is therefore capped at the core count or the shuffle partition
    count, whichever is larger.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = int(spark.conf.get(_LISTING_TASKS_SETTING))
    num_tasks = min(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), max_tasks
    )
    with configured(spark, {_LISTING_TASKS_SETTING: str(num_tasks)}):
        return spark.read.options(**TEXT_OPTIONS).text(paths)


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    grammar: Grammar = Grammar(),
    as_written: bool = False,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read all records, including malformed ones, from a file, a glob or a folder (recursively).

    Returns ``SOURCE_COLUMN``, ``record_no`` (0 for a header), the file's ``header``, the record's
    ``cells`` and, if ``as_written`` is set, its raw text in ``written``. ``file_filter`` is a
    predicate on ``_metadata`` that prunes files before reading. Invalid UTF-8 bytes become U+FFFD.
    """
    scan_df = _scan_text_files(spark, paths)
    records_df = scan_records(
        scan_df if file_filter is None else scan_df.where(file_filter),
        grammar,
        as_written,
    )
    return records_df.withColumnRenamed("file_path", SOURCE_COLUMN)


def drop_header_records(
    records_df: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Drop header records, failing the job if a header is missing any of ``required_columns``."""
    is_data = col("record_no") > 0
    if not required_columns:
        return records_df.where(is_data)
    missing = array_except(lit(list(required_columns)), "header")
    message = concat(
        source_path(), lit(" lacks the columns: "), array_join(missing, ", ")
    )
    return records_df.where(
        when(is_data, True).when(size(missing) > 0, raise_error(message))
    )


def cells_by_header(
    header_by_alias: Mapping[str, str], empty_as_null: bool = True
) -> list[Column]:
    """Return one column per alias, selecting the cell under the corresponding header name.

    For duplicate header names, the last occurrence is used. A cell that is missing from the header
    or the record is treated as empty.
    """
    normalise_empty = nullif if empty_as_null else coalesce
    header = col("header")
    cells = col("cells")
    empty = lit("")
    return [
        isolate_codegen(
            normalise_empty(get_cell_by_name(header, cells, name), empty)
        ).alias(alias)
        for alias, name in header_by_alias.items()
    ]


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first file at ``path``, without listing the other files."""
    first_file = Location(spark, path).first_file_pattern()
    if first_file is None:
        return []
    lines_df, sample_size = spark.read.options(**TEXT_OPTIONS).text(first_file), 4
    while True:
        sample_lines = [f"{line}\n" for (line,) in lines_df.take(sample_size)]
        records = [cells for cells, _ in Grammar().records(sample_lines)]
        if len(records) > 1 or len(sample_lines) < sample_size:
            return records[0] if records else []
        sample_size *= 8


def read_csv(
    spark: SparkSession,
    path: str,
    header: list[str] | None = None,
    empty_as_null: bool = True,
) -> DataFrame:
    """Read CSV files into one string column per name in ``header``, plus ``SOURCE_COLUMN``.

    ``header`` defaults to the first file's header. Cells are resolved by name with
    ``cells_by_header``, so column order may differ between files.
    """
    header_by_alias = {name: name for name in header or read_header(spark, path)}
    records_df = drop_header_records(read_records(spark, path))
    return records_df.select(
        *cells_by_header(header_by_alias, empty_as_null), SOURCE_COLUMN
    )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from CSV files arriving under a folder, for use with ``parse_micro_batch``."""
    reader = spark.readStream.options(
        **TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return number_lines(reader.text(folder))


def parse_micro_batch(lines_df: DataFrame) -> DataFrame:
    """Parse a ``stream_lines`` micro-batch into records with the ``read_records`` schema."""
    return parse_lines(lines_df).withColumnRenamed("file_path", SOURCE_COLUMN)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder in the CSV dialect that load jobs read."""
    df.write.options(**DIALECT, emptyValue="").csv(folder)


def check_export_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the path holds anything but an export, so a typo cannot replace unrelated data."""
    location = Location(spark, folder)
    location.check_can_be_folder()
    if any(location.names()) and not (location / _EXPORT_MARKER).exists():
        raise FileExistsError(
            f"{location} holds something other than an earlier export"
        )


def export_csv(df: DataFrame, folder: str, single_file: bool = False) -> int:
    """Replace a folder's contents with a CSV export. ``single_file`` writes all rows in one task.

    Rows are written to a sibling staging folder that is renamed into place once complete, so a
    failure leaves the previous export intact. On success, the previous export is kept under
    ``<folder>.previous``. Returns the row count observed during the write.
    """
    spark = df.sparkSession
    export_id = generate_timestamped_name()
    observation = Observation()
    check_export_folder(spark, folder)
    target = Location(spark, folder)
    backup = Location(spark, f"{target}.previous/{export_id}")
    with Location(spark, f"{target}.draft-{export_id}").transient() as staging:
        output_df = df.repartition(1) if single_file else df
        write_csv(
            output_df.observe(observation, count("*").alias("count")), str(staging)
        )
        (staging / _EXPORT_MARKER).write_text("")
        if target.exists():
            target.rename_to(backup)
            logger.info("the previous export is now %s, and may be removed", backup)
        try:
            staging.rename_to(target)
        except BaseException:
            if backup.exists():
                backup.rename_to(target)
            raise
    return observation.get["count"]
