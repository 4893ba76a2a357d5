"""A merge-on-read Parquet table with one current row per key, for jobs that upsert.

Parquet can't be updated in place, and updated keys are spread across the table, so rewriting the
affected partitions would rewrite nearly everything. Each upsert therefore writes only its own
rows to a new folder, and readers take the latest row per key. A folder is only visible once it is
committed to the table's journal, so an interrupted write has no effect and is safe to retry.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsift.errors import ConflictingWrite, NoUsableSource
from claimsift.functions.digests import table_checksum
from claimsift.functions.names import quoted
from claimsift.operators.counting import first_per_group
from claimsift.operators.reshape import union_all
from claimsift.session import create_empty_df
from claimsift.storage import Journal, child, resolve_hadoop_path

# An upsert that reaches this many folders triggers compaction.
MAX_FOLDERS = 16

# Retention period for superseded folders, which active readers may still be using.
GRACE_SECONDS = 24 * 3600


@dataclass(frozen=True)
class Delivery:
    """The name and checksum that identify a batch of rows submitted to a table."""

    name: str
    checksum: str

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Delivery:
        """Create a delivery for ``df``, scanning it eagerly to compute the checksum."""
        return cls(name, table_checksum(df.select(*map(quoted, sorted(df.columns)))))


@dataclass(frozen=True)
class _TableState:
    """A journal record. ``folders`` is ordered oldest first; keys are unique within each folder."""

    keys: list[str]
    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    deliveries: list[str] = field(default_factory=list)
    checksums: dict[str, str] = field(default_factory=dict)


class KeyedTable:
    """A keyed table stored at ``path``. Null is treated as a regular key value.

    A long-running writer, such as a streaming query, deletes the folders it wrote once they have
    been superseded for ``GRACE_SECONDS``. It never deletes anything else.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, child(path, "_journal"))
        # Maps each folder written by this instance to the time it was superseded.
        self._own: dict[str, float | None] = {}

    @classmethod
    def open_or_create(
        cls, path: str, like: DataFrame, keys: Sequence[str]
    ) -> KeyedTable:
        """Open the table at ``path``, creating it with the schema of ``like`` if it is missing."""
        table = cls(like.sparkSession, path)
        _, record = table._journal.latest()
        if record is None:
            table._journal.append(
                asdict(_TableState(list(keys), like.schema.jsonValue())), after=0
            )
        elif record["keys"] != list(keys):
            raise ConflictingWrite(
                f"{path} is keyed by {record['keys']}, not {list(keys)}"
            )
        return table

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        _, state = self._state()
        return self._newest(state, state.folders)

    def has_delivery(self, delivery: Delivery) -> bool:
        """Return whether this delivery has already been committed.

        Raises:
            ConflictingWrite: a delivery with the same name has a different checksum.
        """
        _, state = self._state()
        if state.checksums.get(delivery.name, delivery.checksum) != delivery.checksum:
            raise ConflictingWrite(
                f"{self._path} has another delivery named {delivery.name!r}"
            )
        return delivery.name in state.deliveries

    def upsert(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Insert or update the rows of ``df``, which must not contain duplicate keys."""
        version, state = self._state()
        folders = [*state.folders, self._write(state, df)]
        if len(folders) >= MAX_FOLDERS:
            folders = self._fold(state, folders)
        self._commit(version, state, folders, delivery)

    def replace(self, df: DataFrame, delivery: Delivery | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        version, state = self._state()
        self._commit(version, state, [self._write(state, df)], delivery)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete while no job is using the table."""
        fs, data_glob = resolve_hadoop_path(self._spark, child(self._path, "data", "*"))
        existing = {
            status.getPath().getName() for status in fs.globStatus(data_glob) or ()
        }
        return [
            self._folder(name)
            for name in sorted(existing - set(self._state()[1].folders))
        ]

    def _state(self) -> tuple[int, _TableState]:
        version, record = self._journal.latest()
        if record is None:
            raise NoUsableSource(f"there is no keyed table at {self._path}")
        return version, _TableState(**record)

    def _commit(
        self,
        version: int,
        state: _TableState,
        folders: list[str],
        delivery: Delivery | None,
    ) -> None:
        if delivery is not None:
            state.deliveries.append(delivery.name)
            state.checksums[delivery.name] = delivery.checksum
        self._journal.append(asdict(replace(state, folders=folders)), version)
        self._remove_expired(self._own.keys() - set(folders))

    def _remove_expired(self, superseded: set[str]) -> None:
        now = time.monotonic()
        for name in superseded:
            self._own[name] = self._own[name] or now
            if now - self._own[name] > GRACE_SECONDS:
                fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder(name))
                fs.delete(hadoop_path, True)
                del self._own[name]

    def _folder(self, name: str) -> str:
        return child(self._path, "data", name)

    def _write(self, state: _TableState, df: DataFrame) -> str:
        expected = {
            f.name: f.dataType.simpleString() for f in StructType.fromJson(state.schema)
        }
        if dict(df.dtypes) != expected:
            raise ConflictingWrite(
                f"{self._path} has columns {expected}, not {dict(df.dtypes)}"
            )
        name = uuid.uuid4().hex
        df.write.parquet(self._folder(name))
        self._own[name] = None
        return name

    def _newest(self, state: _TableState, folders: Sequence[str]) -> DataFrame:
        """Return the latest row per key. The large base folder is anti-joined, never ranked."""
        schema = StructType.fromJson(state.schema)
        if not folders:
            return create_empty_df(self._spark, schema)
        base, *deltas = (
            self._spark.read.schema(schema).parquet(self._folder(f)) for f in folders
        )
        if not deltas:
            return base
        updates = deltas[0]
        if len(deltas) > 1:
            with_age = union_all(
                df.withColumn("_age", F.lit(-i)) for i, df in enumerate(deltas)
            )
            updates = first_per_group(with_age, state.keys, [F.asc("_age")]).drop(
                "_age"
            )
        join_condition = [
            base[quoted(key)].eqNullSafe(updates[quoted(key)]) for key in state.keys
        ]
        return base.join(updates, join_condition, "left_anti").unionByName(updates)

    def _fold(self, state: _TableState, folders: list[str]) -> list[str]:
        """Compact the newest folders into one, including older ones up to twice their total size.

        Folder sizes then grow geometrically with age, which limits write amplification.
        """
        retained, to_compact = folders[:-2], folders[-2:]
        sizes = {name: self._bytes(name) for name in folders}
        while retained and sizes[retained[-1]] <= 2 * sum(
            sizes[name] for name in to_compact
        ):
            to_compact.insert(0, retained.pop())
        return [*retained, self._write(state, self._newest(state, to_compact))]

    def _bytes(self, name: str) -> int:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder(name))
        return fs.getContentSummary(hadoop_path).getLength()
