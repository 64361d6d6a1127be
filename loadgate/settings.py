"""YAML settings that define a deployment's file paths and table locations."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

import yaml
from pyspark.sql import SparkSession

from loadgate.sources.database import Connection, Database
from loadgate.sources.location import Location
from loadgate.sources.store import Store
from loadgate.sources.warehouse import Warehouse
from loadgate.spec import SpecError, Targets, build_dataclass


@dataclass(frozen=True)
class Paths:
    """Paths to the source movie files, the reject log and export directories, and the job log."""

    source_csv: str = ""
    rejected_csv: str = ""
    export_csv: str = ""
    log_file: str = ""

    def require(self, name: str) -> str:
        if path := getattr(self, name):
            return path
        raise SpecError(f"the settings lack paths.{name}")


@dataclass(frozen=True)
class Tables:
    """Table names used by the movie load."""

    staging: str = "stg_movies"
    rejects: str = "stg_rejects"
    audit: str = "rejects_raw"

    @property
    def targets(self) -> Targets:
        return Targets(self.staging, self.rejects)


TABLES = Tables()


def _parse_connection(config: Mapping[str, Any]) -> Connection:
    """Build a connection from a JDBC ``url`` or a PostgreSQL ``host``, ``port`` and ``name``."""
    config = {
        "name" if key == "dbname" else key: value for key, value in config.items()
    }
    try:
        if "url" not in config:
            address = f"{config.pop('host')}:{config.pop('port', 5432)}"
            config["url"] = f"jdbc:postgresql://{address}/{config.pop('name')}"
        if "password_env" in config:
            config["password"] = os.environ[config.pop("password_env")]
    except KeyError as error:
        raise SpecError(f"the database settings need {error}") from error
    return build_dataclass(
        Connection, {**config, "password": str(config.get("password", ""))}
    )


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Exactly one of ``warehouse`` (a directory) or ``database`` must be set."""

    paths: Paths = Paths()
    tables: Tables = TABLES
    warehouse: str = ""
    database: Connection | None = None

    def __post_init__(self) -> None:
        if bool(self.warehouse) == bool(self.database):
            raise SpecError("the settings must name either a warehouse or a database")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read a settings file, resolving relative paths against its parent directory.

        ``db`` is an alias for ``database``, and ``dbname`` is an alias for its ``name``.
        """
        location = Location(spark, path)
        config = yaml.safe_load(location.read_text())
        if not isinstance(config, dict):
            raise SpecError(f"{location} is not a YAML mapping")
        paths = {
            key: str(location.parent / value)
            for key, value in config.get("paths", {}).items()
        }
        config["paths"] = build_dataclass(Paths, paths)
        config["tables"] = build_dataclass(Tables, config.get("tables", {}))
        if "warehouse" in config:
            config["warehouse"] = str(location.parent / config["warehouse"])
        if db_config := config.pop("db", {}) | config.get("database", {}):
            config["database"] = _parse_connection(db_config)
        return build_dataclass(cls, config)

    def open_store(self, spark: SparkSession) -> Store:
        return (
            Database(spark, self.database)
            if self.database
            else self.open_warehouse(spark)
        )

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        if not self.warehouse:
            raise SpecError(
                "this job needs a warehouse, but the settings name a database"
            )
        return Warehouse(spark, self.warehouse)
