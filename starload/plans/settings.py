"""Run the pipeline from JSON settings. Settings are fully validated before anything is written."""

import json
import time
from dataclasses import MISSING, dataclass, fields, replace
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import SparkSession

from starload.operators.schema import cast_or_reject, match_columns
from starload.plans.cleaning import cast_hires_to_string
from starload.plans.loading import RunResult, UnreadableRecords, load_and_report
from starload.plans.model import (
    DEPARTMENTS,
    HIRES,
    JOBS,
    REPORT_YEAR,
    SOURCE_SCHEMAS,
    Star,
)
from starload.runtime import run_concurrently
from starload.sources.specs import FILE_FORMATS, DatabaseSource, FileSource, Source
from starload.warehouse.batches import BatchConfig
from starload.warehouse.loads import Load
from starload.warehouse.tables import Warehouse

Section = TypeVar("Section")

_TARGETS = (HIRES, DEPARTMENTS, JOBS)


class SettingsError(ValueError):
    """Raised when the settings are incomplete or contain an invalid value."""


@dataclass(frozen=True)
class Target:
    """The target catalog schema and the storage location to use if it has to be created."""

    schema: str
    location: str | None = None


@dataclass(frozen=True)
class Settings:
    """Configuration for a single pipeline run."""

    sources: dict
    target: Target
    chunk_size: int
    year: int = REPORT_YEAR
    run_id: str | None = None

    def __post_init__(self) -> None:
        if self.chunk_size < 1:
            raise SettingsError(f"chunk_size must be positive, not {self.chunk_size}")
        if not 1 <= self.year <= 9999:
            raise SettingsError(f"year must be from 1 to 9999, not {self.year}")
        if self.run_id is not None:
            try:
                Load(self.run_id)
            except ValueError as error:
                raise SettingsError(f"run_id: {error}") from None

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse and validate settings. Unknown keys are rejected, since they are usually typos."""
        try:
            config = _require_object("settings", json.loads(text))
        except json.JSONDecodeError as error:
            raise SettingsError(f"settings are not valid JSON: {error}") from None
        sections = {
            "sources": _parse_sources(
                _require_object("sources", config.get("sources"))
            ),
            "target": _parse_section(Target, "target", config.get("target")),
        }
        return _parse_section(cls, "settings", {**config, **sections})


class Extract(NamedTuple):
    """The valid rows and unreadable records extracted from the three sources."""

    star: Star
    unreadable: UnreadableRecords


def read_sources(spark: SparkSession, sources: dict[str, Source]) -> Extract:
    """Read the three sources with their declared schemas. Unexpected columns are rejected.

    A record is unreadable if it cannot be parsed into fields or its id is not an integer.
    """
    read_results = run_concurrently(
        spark, *[partial(sources[name].read, spark) for name in SOURCE_SCHEMAS]
    )
    valid_dfs, unreadable = [], {}
    for table, schema, (df, corrupt_dfs) in zip(
        _TARGETS, SOURCE_SCHEMAS.values(), read_results
    ):
        match_columns(df, schema)
        valid_df, *failed_cast_dfs = (
            [cast_hires_to_string(df)] if table == HIRES else cast_or_reject(df, schema)
        )
        valid_dfs.append(valid_df)
        unreadable[table] = [*corrupt_dfs, *failed_cast_dfs]
    return Extract(Star(*valid_dfs), unreadable)


def run_with_settings(spark: SparkSession, settings: Settings) -> RunResult:
    """Run the extract, load and report steps. The elapsed time includes the extract."""
    start_time = time.perf_counter()
    source, unreadable = read_sources(spark, settings.sources)
    warehouse = Warehouse(spark, settings.target.schema, settings.target.location)
    batch_config = BatchConfig(settings.chunk_size)
    result = load_and_report(
        warehouse,
        source,
        batch_config,
        settings.year,
        settings.run_id,
        unreadable=unreadable,
    )
    return replace(result, elapsed_seconds=time.perf_counter() - start_time)


def _require_object(key_path: str, value: object) -> dict:
    if not isinstance(value, dict):
        raise SettingsError(f"{key_path} must be given as a JSON object")
    return value


def _parse_sources(config: dict) -> dict[str, Source]:
    """Parse the three sources, configured individually or as one shared database or folder."""
    if "format" in config:
        config = {name: _build_table_config(config, name) for name in SOURCE_SCHEMAS}
    if config.keys() != SOURCE_SCHEMAS.keys():
        raise SettingsError(
            f"sources must give a format, or name exactly {list(SOURCE_SCHEMAS)}"
        )
    return {
        name: _parse_source(f"sources.{name}", config[name]) for name in SOURCE_SCHEMAS
    }


def _build_table_config(shared_config: dict, name: str) -> dict:
    if shared_config["format"] == "jdbc":
        return {**shared_config, "table": name}
    folder_source = _parse_section(FileSource, "sources", shared_config)
    return {
        **shared_config,
        "path": f"{folder_source.path}/{name}.{folder_source.format}",
    }


def _parse_source(key_path: str, value: object) -> Source:
    config = dict(_require_object(key_path, value))
    if config.get("format") in FILE_FORMATS:
        return _parse_section(FileSource, key_path, config)
    if config.pop("format", None) == "jdbc":
        return _parse_section(DatabaseSource, key_path, config)
    raise SettingsError(f"{key_path}.format must be one of {[*FILE_FORMATS, 'jdbc']}")


def _parse_section(section_cls: type[Section], key_path: str, value: object) -> Section:
    """Build a dataclass from a JSON object. Errors include only keys, as values may be secrets."""
    config = _require_object(key_path, value)
    fields_by_name = {field.name: field for field in fields(section_cls)}
    for name, item in config.items():
        if name not in fields_by_name:
            raise SettingsError(f"{key_path} has an unknown key {name!r}")
        expected_type = fields_by_name[name].type
        if (
            item == ""
            or not isinstance(item, expected_type)
            or isinstance(item, bool) != (expected_type is bool)
        ):
            raise SettingsError(f"{key_path}.{name} is empty or has the wrong type")
    for name, field in fields_by_name.items():
        if (
            name not in config
            and field.default is MISSING
            and field.default_factory is MISSING
        ):
            raise SettingsError(f"{key_path} lacks {name!r}")
    return section_cls(**config)
