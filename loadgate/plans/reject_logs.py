"""Storage layout for CSV reject logs, with one directory per load run."""

import re

from pyspark.sql import DataFrame, SparkSession

from loadgate.plans.export import write_reject_log
from loadgate.rejects.payloads import unpack_payloads
from loadgate.sources.location import Location, literal_glob, generate_timestamped_name

_RUN_NAME_PATTERN = re.compile(r"run-\d{8}T[\d.]+Z-\w+")


def generate_run_name(profile: str) -> str:
    return f"run-{generate_timestamped_name()}-{profile}"


class RejectLogs:
    """Manage reject logs under a path, or under ``<path>.runs`` if the path names a file.

    A file at the path is never modified. Each log is written as a draft before its load commits
    and published afterwards, so readers never see the log of a failed load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = Location(spark, path)
        is_file = not self._path.is_folder() and (
            self._path.exists() or path.endswith(".csv")
        )
        self._folder = Location(spark, f"{self._path}.runs") if is_file else self._path
        self._folder.check_can_be_folder()
        self._drafts = self._folder / "_drafts"

    def write_draft(self, run_name: str, rejects: DataFrame) -> str:
        """Write stored rejects to a draft log with their raw cell values and return its path."""
        draft_path = str(self._drafts / run_name)
        write_reject_log(
            unpack_payloads(rejects, "source_file", "error_reason"), draft_path
        )
        return draft_path

    def publish(self, run_name: str) -> None:
        (self._drafts / run_name).rename_to(self._folder / run_name)

    def drafts(self) -> list[str]:
        """List the runs that stopped before publishing their log, oldest first."""
        return sorted(self._drafts.names())

    def runs(self) -> list[str]:
        """List the runs with a published log, oldest first."""
        return sorted(filter(_RUN_NAME_PATTERN.fullmatch, self._folder.names()))

    def path_of(self, run_name: str) -> str:
        return str(self._folder / run_name)

    def other_paths(self) -> list[str]:
        """List the paths of logs that were not written by a load run."""
        if self._path.is_folder():
            external_names = (
                n
                for n in self._path.names()
                if n[0] not in "._" and not _RUN_NAME_PATTERN.fullmatch(n)
            )
            return [literal_glob(f"{self._path}/{name}") for name in external_names]
        return (
            [str(self._path)]
            if self._path.exists() or not self._folder.exists()
            else []
        )
