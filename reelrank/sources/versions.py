"""Versioned outputs with atomic commits, so an interrupted run cannot corrupt earlier results.

Every write goes to a new numbered subdirectory and finishes by creating a commit marker there.
Readers skip uncommitted versions. Nothing is overwritten or deleted, so in-progress reads remain
valid. Assumes a single writer at a time.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from reelrank.operators.relational import overlay, create_local_dataframe
from reelrank.runtime import estimate_size_bytes
from reelrank.sources.filesystem import FileSystem

# Maximum number of versions a table read has to combine; exceeding it triggers compaction.
MAX_PARTS = 30

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d{10})-[0-9a-f]{8}")


class Version(NamedTuple):
    number: int
    path: str
    notes: dict


class VersionedFolder:
    """A directory of numbered versions, where only committed versions are visible to readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._tracked: list[tuple[int, str]] | None = None

    def history(
        self, version_filter: Callable[[int], bool] = lambda _: True
    ) -> Iterator[Version]:
        """Yield committed versions, newest first, filtering by number before opening them."""
        for number, path in reversed(self._started()):
            if version_filter(number) and self._files.exists(
                f"{path}/{_COMMIT_MARKER}"
            ):
                yield Version(
                    number,
                    path,
                    json.loads(self._files.read_text(f"{path}/{_COMMIT_MARKER}")),
                )

    def latest(self) -> Version | None:
        return next(self.history(), None)

    @contextmanager
    def publish(self, **metadata: object) -> Iterator[str]:
        """Yield a new output path and commit it as the latest version if the block succeeds."""
        number = max((number for number, _ in self._started()), default=0) + 1
        path = f"{self.path}/v{number:010d}-{uuid.uuid4().hex[:8]}"
        if self._tracked is not None:
            self._tracked = [*self._tracked, (number, path)]
        yield path
        self._files.create_text(f"{path}/{_COMMIT_MARKER}", json.dumps(metadata))

    def track(self, versions: Sequence[Version]) -> None:
        """Track only ``versions`` and this instance's later writes, without listing the directory."""
        self._tracked = [version[:2] for version in versions]

    def _started(self) -> list[tuple[int, str]]:
        if self._tracked is not None:
            return self._tracked
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, self._files.list_names(self.path)
        )
        return [
            (int(match[1]), f"{self.path}/{match[0]}") for match in matches if match
        ]


class StoredTable:
    """A Parquet table with atomic replace and append operations.

    Streaming jobs pass a ``batch_id`` to make writes idempotent: a batch replayed after a restart
    is detected and skipped. If ``schema`` is given, reads return an empty DataFrame until the
    first write. With ``sole_writer``, versions are tracked in memory after the first write, which
    avoids directory listings that slow down as versions accumulate. Passing a ``batch_id``
    implies ``sole_writer``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        sole_writer: bool = False,
    ):
        self._spark = spark
        self._schema = schema
        self._sole_writer = sole_writer
        self._folder = VersionedFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.latest() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        if versions := self._parts():
            return self._combine(versions)
        if self._schema is None:
            raise FileNotFoundError(f"No table has been stored in {self._folder.path}")
        return create_local_dataframe(self._spark, [], self._schema)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self._is_replay(batch_id):
            self._write(df, batch_id, replaces_from=0)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self._is_replay(batch_id):
            self._write(df, batch_id, replaces_from=None)
            self._compact(batch_id)

    def superseded(self) -> list[str]:
        """Return version paths that new readers no longer need, for a retention policy to expire."""
        active = self._parts()
        history = VersionedFolder(self._spark, self._folder.path).history()
        return [
            v.path for v in history if v not in active and v.number < active[-1].number
        ]

    def _is_replay(self, batch_id: int | None) -> bool:
        latest = None if batch_id is None else self._folder.latest()
        return latest is not None and latest.notes["batch_id"] == batch_id

    def _write(
        self, df: DataFrame, batch_id: int | None, replaces_from: int | None
    ) -> None:
        """Commit a version that supersedes earlier ones from ``replaces_from`` onwards, if set."""
        metadata = {"batch_id": batch_id, "replaces_from": replaces_from}
        with self._folder.publish(schema=df.schema.jsonValue(), **metadata) as path:
            df.write.parquet(path)
        if self._sole_writer or batch_id is not None:
            self._folder.track(self._parts())

    def _compact(self, batch_id: int | None) -> None:
        """Compact recent versions once ``MAX_PARTS`` is exceeded, skipping much larger old ones."""
        retained = self._parts()
        if len(retained) <= MAX_PARTS:
            return
        retained, to_compact = retained[: MAX_PARTS // 2], retained[MAX_PARTS // 2 :]
        while retained and self._size(retained[-1:]) <= self._size(to_compact):
            to_compact.insert(0, retained.pop())
        self._write(
            self._combine(to_compact),
            batch_id,
            retained[-1].number + 1 if retained else 0,
        )

    def _parts(self) -> list[Version]:
        """Return the active (not superseded) versions, oldest first."""
        versions, replaced_from = [], math.inf
        for version in self._folder.history(lambda number: number < replaced_from):
            versions.insert(0, version)
            if version.notes["replaces_from"] is not None:
                replaced_from = version.notes["replaces_from"]
        return versions

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        return self._scan(versions)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = StructType.fromJson(versions[-1].notes["schema"])
        return self._spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _size(self, versions: Sequence[Version]) -> int:
        return estimate_size_bytes(self._scan(versions))


class KeyedTable(StoredTable):
    """A merge-on-read table that returns the most recently written row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows by writing only ``df``, which must be unique by key."""
        self.append(df, batch_id)

    def _combine(self, versions: Sequence[Version]) -> DataFrame:
        base, *deltas = versions
        if not deltas:
            return self._scan([base])
        # Version numbers are zero-padded, so file paths sort in write order.
        updates = self._scan(deltas).withColumn("_written", col("_metadata.file_path"))
        newest_first = Window.partitionBy(self._keys).orderBy(desc("_written"))
        latest_updates = updates.withColumn(
            "_age", row_number().over(newest_first)
        ).filter("_age = 1")
        return overlay(
            self._scan([base]), latest_updates.drop("_written", "_age"), self._keys
        )


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the committed snapshot."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
