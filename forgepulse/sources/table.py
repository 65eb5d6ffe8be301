"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and a failed write leaves partial output.
Each write therefore goes to a new folder, and a numbered transaction log entry lists the folders
that make up the table. Data files are immutable, which gives readers snapshot isolation.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, substring_index
from pyspark.sql.types import StructField, StructType

from forgepulse.sources import files, partitions


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit conflicts with another writer's changes."""


@dataclass(frozen=True)
class Part:
    """The output of one write to one partition, with min/max statistics for the table's ``bounded`` column."""

    folder: str
    least: int | None = None
    greatest: int | None = None

    def value(self, column: str) -> str:
        """Return a partition column's raw value from the folder path."""
        return re.search(f"/{column}=([^/]*)", self.folder).group(1)

    def may_hold(self, ranges: Iterable[tuple[int, int]]) -> bool:
        return self.least is not None and any(
            low <= self.greatest and self.least <= high for low, high in ranges
        )


@dataclass(frozen=True)
class Version:
    """A table version: its ``parts``, any external (``adopted``) files, and the names of its processed ``inputs``."""

    number: int
    schema: StructType
    table_created_at: datetime
    parts: tuple[Part, ...] = ()
    inputs: frozenset[str] = frozenset()
    adopted: str | None = None

    @classmethod
    def from_entry(cls, version_number: int, entry_json: str) -> Version:
        entry = json.loads(entry_json)
        schema = StructType.fromJson(entry["schema"])
        created_at = datetime.fromisoformat(entry["created_at"])
        parts = tuple(Part(*part) for part in entry["parts"])
        return cls(
            version_number,
            schema,
            created_at,
            parts,
            frozenset(entry["inputs"]),
            entry["adopted"],
        )

    def entry(self) -> str:
        metadata = {
            "schema": self.schema.jsonValue(),
            "created_at": self.table_created_at.isoformat(),
        }
        parts = [(part.folder, part.least, part.greatest) for part in self.parts]
        return json.dumps(
            {
                **metadata,
                "parts": parts,
                "inputs": sorted(self.inputs),
                "adopted": self.adopted,
            }
        )

    def parts_with(self, column: str, values: Iterable[object]) -> list[Part]:
        partition_values = set(map(str, values))
        return [part for part in self.parts if part.value(column) in partition_values]


def compute_state_digest(
    parts: Iterable[Part], external_path: str | None = None
) -> str:
    """Return a deterministic hash of the part folders and the external path."""
    return hashlib.sha256(
        repr((sorted(part.folder for part in parts), external_path)).encode()
    ).hexdigest()[:32]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table stored at ``path``.

    Attributes:
        schema: the declared schema; non-nullable columns are validated on every write.
        partition_by: the partition columns.
        derive: adds derived columns, such as a partition date, to incoming rows.
        bounded: an integer column whose min/max statistics are recorded for each part.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] = lambda rows: rows
    bounded: str | None = None

    def exists(self) -> bool:
        return bool(self._numbers())

    def version(self) -> Version:
        if not (version_numbers := self._numbers()):
            raise FileNotFoundError(f"no table at {self.path}")
        return self._entry(version_numbers[-1])

    def create_if_absent(self) -> Table:
        if not self.exists():
            with suppress(ConcurrentWriteError):
                self._publish(self._blank(self.schema))
        return self

    def adopt(self, path: str) -> Table:
        """Create the table from external Parquet files, without copying or ever modifying them."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self.path} already")
        self._publish(
            self._blank(self.schema), adopted=files.resolve_uri(self.spark, path)
        )
        return self

    def take_over(self) -> Table:
        """Copy any external files into the table's own partitions so that it no longer depends on them."""
        if self.version().adopted:
            self.update(lambda rows: rows)
        return self

    def read(
        self,
        part_filter: Callable[[Part], bool] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the given or latest version. Parts rejected by ``part_filter`` are pruned before file listing."""
        version = version or self.version()
        return self._scan(
            version.schema, list(filter(part_filter, version.parts)), version.adopted
        )

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(self.schema or self.version().schema, parts)

    def replace(
        self, rows: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> Table:
        """Overwrite the table with ``rows``, creating it if needed.

        ``verify`` receives the staged rows before the commit and can abort it by raising.
        """
        schema = self.schema or rows.schema
        base = self.version() if self.exists() else self._blank(schema)
        parts = self.stage(rows)
        if verify:
            verify(self._scan(schema, parts))
        self._publish(
            base, schema=schema, parts=tuple(parts), inputs=frozenset(), adopted=None
        )
        return self

    def update(
        self, transform: Callable[[DataFrame], DataFrame], inputs: Iterable[str] = ()
    ) -> Table:
        """Overwrite the table with ``transform(table)``, recording ``inputs`` in the same commit."""
        base = self.version()
        parts = self.stage(transform(self._scan(base.schema, base.parts, base.adopted)))
        self._publish(
            base, parts=tuple(parts), inputs=base.inputs.union(inputs), adopted=None
        )
        return self

    def append(self, rows: DataFrame, inputs: Iterable[str] = ()) -> DataFrame:
        """Append rows and return them as stored."""
        parts = self.stage(rows)
        self.commit(parts, inputs=inputs)
        return self.read_parts(parts)

    def replace_partitions(
        self, rows: DataFrame, column: str, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions where ``column`` is in ``values``, even if ``rows`` is empty."""
        replaced_parts = self.take_over().version().parts_with(column, values)
        self.commit(self.stage(rows), replaced_parts)

    def stage(self, rows: DataFrame, as_partitioned: bool = False) -> list[Part]:
        """Write uncommitted parts, rebalancing by partition to avoid small files unless ``as_partitioned`` is set."""
        rows = self.derive(rows)
        if self.schema:
            rows = rows.select(*[self._conform(field) for field in self.schema])
        if self.partition_by and not as_partitioned:
            rows = partitions.rebalance(rows, *self.partition_by)
        folders = [f"write={uuid.uuid4()}"]
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/{folders[0]}")
        for _ in self.partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in files.names(self.spark, f"{self.path}/{parent}")
            ]
        parts = [Part(folder) for folder in sorted(folders)]
        return self._with_ranges(parts) if self.bounded and parts else parts

    def commit(
        self,
        added: Sequence[Part],
        removed: Collection[Part] = (),
        inputs: Iterable[str] = (),
    ) -> None:
        """Atomically add and remove parts, preserving parts added by concurrent writers."""
        removed_parts = set(removed)
        inputs = frozenset(inputs)
        while added or removed_parts or inputs:
            base = self.version()
            if not removed_parts.issubset(base.parts):
                raise ConcurrentWriteError(self.path)
            retained_parts = [part for part in base.parts if part not in removed_parts]
            try:
                return self._publish(
                    base, parts=(*retained_parts, *added), inputs=base.inputs | inputs
                )
            except ConcurrentWriteError:
                if self.version().number == base.number:
                    raise

    def superseded(self, num_retained: int) -> list[str]:
        """List the folders and log entries not needed by the current version or the ``num_retained`` before it."""
        version_numbers = self._numbers()
        expired = version_numbers[: -num_retained - 1]
        retained = version_numbers[-num_retained - 1 :]
        old_folders, live_folders = (
            {part.folder for n in versions for part in self._entry(n).parts}
            for versions in (expired, retained)
        )
        return [
            *(f"{self.path}/{folder}" for folder in sorted(old_folders - live_folders)),
            *map(self._entry_path, expired),
        ]

    def _with_ranges(self, parts: list[Part]) -> list[Part]:
        depth = 1 + len(self.partition_by)
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        ranges = (
            self.read_parts(parts)
            .groupBy(folder)
            .agg(F.min(self.bounded), F.max(self.bounded))
        )
        return [
            Part(unquote(name), min_value, max_value)
            for name, min_value, max_value in sorted(ranges.collect())
        ]

    def _conform(self, field: StructField) -> Column:
        value = col(field.name).cast(field.dataType)
        if not field.nullable:
            value = coalesce(
                value, raise_error(f"{field.name} is required in {self.path}")
            )
        return value.alias(field.name)

    def _scan(
        self,
        schema: StructType,
        parts: Sequence[Part],
        external_path: str | None = None,
    ) -> DataFrame:
        external_rows = (
            self.derive(self.spark.read.schema(schema).parquet(external_path))
            if external_path
            else None
        )
        if external_path and not parts:
            return external_rows
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        rows = reader.parquet(*[f"{self.path}/{part.folder}" for part in parts]).select(
            *schema.names
        )
        return rows.unionByName(external_rows) if external_path else rows

    def _blank(self, schema: StructType) -> Version:
        return Version(0, schema, datetime.now(timezone.utc))

    def _publish(self, base: Version, **changes: object) -> None:
        version = replace(base, number=base.number + 1, **changes)
        try:
            files.write_text_atomically(
                self.spark, self._entry_path(version.number), version.entry()
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(self.path) from exc

    def _entry(self, version_number: int) -> Version:
        return Version.from_entry(
            version_number,
            files.read_text(self.spark, self._entry_path(version_number)),
        )

    def _numbers(self) -> list[int]:
        names = files.names(self.spark, f"{self.path}/log")
        return sorted(
            int(name.removesuffix(".json"))
            for name in names
            if re.fullmatch(r"\d+\.json", name)
        )

    def _entry_path(self, version_number: int) -> str:
        return f"{self.path}/log/{version_number:08d}.json"
