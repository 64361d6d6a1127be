"""The end-to-end nightly pipeline: load, log the rejects, audit the log and export clean data."""

import logging
from dataclasses import astuple, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from loadgate.datasets import movies
from loadgate.plans.audit import append_audit, audit_label, wrap_log_records
from loadgate.plans.export import export_staging, read_reject_log
from loadgate.plans.load import LoadReport
from loadgate.plans.movies import build_movie_load
from loadgate.plans.reject_logs import RejectLogs, generate_run_name
from loadgate.settings import Settings
from loadgate.sources.csv_files import check_export_folder, read_csv, read_records
from loadgate.spec import STRICT

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's load report, its outputs, and their row counts before the run.

    Outputs written from scratch have no entry in ``rows_before``. ``load`` is None if the run only
    resumed an earlier one. ``rows_read_back`` holds the row counts of outputs that a later step
    has already read in full.
    """

    load: LoadReport | None
    rows_before: dict[str, int]
    outputs: dict[str, DataFrame]
    rows_read_back: dict[str, int] = field(default_factory=dict)

    def sizes(self) -> DataFrame:
        """Return each output's row count before the run and as read back after the write."""
        count_dfs = (
            self._rows_after(name).select(
                lit(name).alias("output_name"),
                lit(self.rows_before.get(name, 0)).cast("bigint").alias("rows_before"),
                "rows_after",
            )
            for name in self.outputs
        )
        return reduce(DataFrame.union, count_dfs)

    def _rows_after(self, name: str) -> DataFrame:
        """Return an output's row count as one row, scanning only if the count is not yet known."""
        output_df = self.outputs[name]
        if name not in self.rows_read_back:
            return output_df.agg(count("*").alias("rows_after"))
        row_count = lit(self.rows_read_back[name]).cast("bigint")
        return output_df.sparkSession.range(1, numPartitions=1).select(
            row_count.alias("rows_after")
        )


def run_all(spark: SparkSession, settings_path: str) -> RunReport:
    """Run all four pipeline steps as configured in a settings file.

    All paths are validated first. The load and the audit of its log share one commit, and the log
    is published last. A draft log whose commit exists therefore indicates an interrupted run. The
    next call resumes that run instead of reloading, so each row is stored exactly once.
    """
    settings = Settings.read(spark, settings_path)
    store = settings.open_store(spark)
    tables = settings.tables
    paths = settings.paths
    source_path = paths.require("source_csv")
    export_dir = paths.require("export_csv")
    logs = RejectLogs(spark, paths.require("rejected_csv"))
    check_export_folder(spark, export_dir)
    rows_before = {table: store.count(table) for table in astuple(tables)}
    load_report = None
    rows_read_back = {}

    if run_name := next(
        (name for name in logs.drafts() if store.is_done(audit_label(name))), None
    ):
        logger.info("finishing %s, whose rows are stored already", run_name)
    else:
        run_name = generate_run_name(STRICT)
        with store.change(audit_label(run_name)) as txn:
            load_report = build_movie_load(spark, source_path, tables).append_to(txn)
            draft_path = logs.write_draft(run_name, load_report.rejects.rows)
            audit_df = wrap_log_records(read_records(spark, draft_path))
            rows_read_back["reject_log"] = append_audit(
                txn, audit_df, tables.audit
            ).count
        logger.info("%s", load_report)
    rows_read_back[tables.staging] = export_staging(store, export_dir, tables.staging)
    logs.publish(run_name)

    outputs = {table: store.read(table) for table in astuple(tables)}
    outputs["reject_log"] = read_reject_log(spark, logs.path_of(run_name))
    outputs["clean_export"] = read_csv(spark, export_dir, header=movies.COLUMNS)
    return RunReport(load_report, rows_before, outputs, rows_read_back)
