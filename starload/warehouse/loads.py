"""Load identifiers and progress tracking, used to detect loads already applied to a table."""

import json
import re
from dataclasses import dataclass, field
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame

from starload.runtime import unique_name
from starload.warehouse.tables import TableProperties, Warehouse

LOAD_ID = "LOAD_ID"

_TAG_PREFIX = "load_"


class Progress(NamedTuple):
    """A writer's recorded progress in one table."""

    load: "Load"
    done: bool
    details: dict

    @classmethod
    def parse(cls, progress_json: str) -> "Progress":
        """Deserialize a table property value produced by :meth:`Load.note`."""
        payload = json.loads(progress_json)
        load = Load(bytes.fromhex(payload["writer"]).decode(), payload["sequence"])
        return cls(load, payload["done"], payload["details"])


@dataclass(frozen=True)
class Load:
    """Identifies a batch run, or one micro-batch of a stream by its increasing sequence number.

    A table tracks only each writer's latest load, so an unbounded stream uses one table property.
    ``Load()`` creates a new load with a unique writer name.
    """

    writer: str = field(default_factory=unique_name)
    sequence: int = 0

    def __post_init__(self) -> None:
        if not isinstance(self.writer, str) or not re.fullmatch(
            r"[\w.:-]+", self.writer, re.ASCII
        ):
            raise ValueError(
                f"a load is named by letters, digits and _.:- only: {self.writer!r}"
            )

    def __str__(self) -> str:
        return f"{self.writer}.{self.sequence}"

    @property
    def tag(self) -> str:
        """A short hash of the writer name that is safe in table names and property keys."""
        return _TAG_PREFIX + sha256(self.writer.encode()).hexdigest()[:20]

    def note(self, done: bool = True, **details: int) -> TableProperties:
        """Return the table property that records this load's progress."""
        # Hex-encode the writer: Spark redacts properties containing words like "url", as in "hourly".
        load_fields = {"writer": self.writer.encode().hex(), "sequence": self.sequence}
        return {self.tag: json.dumps({**load_fields, "done": done, "details": details})}

    def progress(self, warehouse: Warehouse, table: str) -> Progress | None:
        """Return the progress of this load or a later one by its writer, or None if not started."""
        progress_json = warehouse.notes(table).get(self.tag)
        latest = progress_json and Progress.parse(progress_json)
        return latest if latest and latest.load.sequence >= self.sequence else None

    def store(self, warehouse: Warehouse, table: str, df: DataFrame) -> None:
        """Write rows idempotently by overwriting this load's partition of the table."""
        warehouse.replace_partition(table, df, **{LOAD_ID: str(self)})


def list_started_loads(warehouse: Warehouse, table: str) -> list[Progress]:
    """Return the progress of every load recorded in the table's properties."""
    properties = warehouse.notes(table)
    return [
        Progress.parse(properties[key])
        for key in properties
        if key.startswith(_TAG_PREFIX)
    ]


def list_unfinished_loads(warehouse: Warehouse, table: str) -> list[Progress]:
    """Return the progress of every load into the table that has started but not finished."""
    return [
        progress
        for progress in list_started_loads(warehouse, table)
        if not progress.done
    ]


def check_no_unfinished_loads(warehouse: Warehouse, table: str) -> None:
    """Raise if an unfinished load still needs to reconcile its rows with those already written."""
    unfinished_writers = [
        progress.load.writer for progress in list_unfinished_loads(warehouse, table)
    ]
    if unfinished_writers:
        raise RuntimeError(
            f"a load into {table} has not finished; restart or undo {unfinished_writers}"
        )
