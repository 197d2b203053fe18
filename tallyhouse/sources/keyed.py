"""Merge-on-read upserts and deletes by key, with write cost proportional to the change size.

Scattered keys can touch every file in a table, so each change is written alongside the base table
as a delta of new rows and tombstones for deleted keys. Deltas override the base table at read time.
They are periodically merged with each other and, once large enough, compacted into the base table.

A delta is committed when its commit marker, an empty file, exists. Changes are therefore atomic
even if a job fails partway. Each delta records the table's key and schema, so a job given only the
path can resolve the table, and all jobs resolve it the same way.
"""

import json
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from tallyhouse.operators.key_sets import KeySet
from tallyhouse.operators.selection import first_per_key
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import ParquetTable, conform_to_schema, write_and_count
from tallyhouse.sources.workspace import materialized

log = logging.getLogger(__name__)

_DELETED, _POSITION = "_deleted", "_position"

# Maintenance labels: several deltas merged into one, or all deltas compacted into the base table.
_MERGED, _FOLDED = "merged", "folded"

# All other deltas are labeled with this prefix followed by the change ID.
_CHANGE_PREFIX = "change-"

_LAYOUT_FILE = "_layout.json"


class _Delta(NamedTuple):
    """A delta at commit position ``last`` that covers all commits from ``first`` to ``last``."""

    last: int
    first: int
    label: str

    @classmethod
    def named(cls, name: str) -> "_Delta":
        last, first, label = name.split("-", 2)
        return cls(int(last), int(first), label)

    @property
    def name(self) -> str:
        return f"{self.last}-{self.first}-{self.label}"


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table and its deltas, with one row per ``key``. Supports one writer at a time.

    Jobs that read the ``base`` directory directly see changes only after ``compact``.

    Attributes:
        sequence: an ordering column. The row with the highest value per key is kept, regardless
            of arrival order. If unset, the latest change takes precedence.
        max_deltas: the maximum number of deltas a read has to open.
        fold_share: the ratio of total delta size to base table size required for auto-compaction.
    """

    base: ParquetTable
    key: str
    sequence: str | None = None
    max_deltas: int = 8
    fold_share: float = 0.25

    @classmethod
    def with_deltas(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Open a table from its pending deltas' metadata, or return ``None`` if it has none."""
        placeholder = cls(ParquetTable(spark, path, schema=""), key="")
        if not (pending := placeholder._unfolded()):
            return None
        if not (layout := placeholder._layout(pending[-1])):
            raise ValueError(
                f"the deltas of {path} name no key; give it to compact them"
            )
        base = ParquetTable(spark, path, layout["schema"], layout["partition_by"])
        return cls(base, layout["key"], layout["sequence"])

    def read(self) -> DataFrame:
        """Read the table with pending deltas applied. Unchanged rows are not shuffled."""
        base_df, pending = self._stored(), self._pending()
        if not pending:
            return base_df
        changes_df = self._overrides(pending)
        unchanged_df = KeySet.of(changes_df.select(self.key)).others(base_df, copies=1)
        return unchanged_df.union(
            changes_df.filter(~col(_DELETED)).select(base_df.columns)
        )

    def has_change(self, change_id: str | int) -> bool:
        """Return whether the change has ever been applied."""
        return any(
            delta.label == _format_change_label(change_id) for delta in self._history()
        )

    def change_ids(self) -> list[str]:
        """Return the IDs of all applied changes in commit order."""
        labels = (delta.label for delta in self._history())
        return [
            label.removeprefix(_CHANGE_PREFIX)
            for label in labels
            if label.startswith(_CHANGE_PREFIX)
        ]

    def overrides_any(self, df: DataFrame) -> bool:
        """Return whether any key in ``df`` appears in a pending delta."""
        if not (pending := self._pending()):
            return False
        changed_keys = KeySet.of(self._latest(pending).select(self.key))
        return not changed_keys.matching(df.select(self.key)).isEmpty()

    def upsert(self, batch_df: DataFrame, change_id: str | int) -> int | None:
        """Upsert whole rows and return the row count, or ``None`` if already applied.

        The base table is not read. Rows in the batch that share a key must be identical, unless
        a ``sequence`` column is set to deduplicate them.
        """

        def build_delta() -> DataFrame:
            df = conform_to_schema(batch_df, self.base.schema).withColumn(
                _DELETED, lit(False)
            )
            if self.sequence:
                return first_per_key(df, [self.key], [desc(self.sequence)])
            distinct_df = df.distinct()
            if (
                conflict := distinct_df.groupBy(self.key)
                .count()
                .filter("count > 1")
                .first()
            ):
                raise ValueError(
                    f"the batch has different rows with {self.key} {conflict[0]}"
                )
            return distinct_df

        return self._apply(build_delta, change_id)

    def delete(self, condition: Column, change_id: str | int) -> int | None:
        """Delete currently matching rows and return the count, or ``None`` if already applied."""
        if self.sequence:
            raise ValueError(
                "a table with a sequence takes no deletes: a late row would undo them"
            )
        tombstone = lit(True).alias(_DELETED)
        return self._apply(
            lambda: self.read().filter(condition).select(self.key, tombstone), change_id
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table and return the row count. ``df`` must not derive from this table."""
        row_count = self.base.replace(df)
        self._retire_deltas()
        return row_count

    def compact(self) -> None:
        """Compact pending deltas into the base table, rewriting only files with overridden rows.

        The deltas keep overriding the base table until the last step, so any step is safe to retry.
        """
        self.base.recover()
        if pending := self._pending():
            with materialized(self._overrides(pending).select(self.key)) as keys_df:
                self.base.delete_keys(KeySet.of(keys_df))
            self.base.append(self._overrides(pending).filter(~col(_DELETED)))
            self._retire_deltas()

    def _retire_deltas(self) -> None:
        if pending := self._pending():
            self._receipt(_Delta(pending[-1].last + 1, 1, _FOLDED)).touch()

    def _apply(
        self, build_delta: Callable[[], DataFrame], change_id: str | int
    ) -> int | None:
        if self.has_change(change_id):
            log.info("%s already has the change %s", self.base.path, change_id)
            return None
        self._require_same_key(self._unfolded())
        if not Location(self.base.spark, self.base.path).names():
            # Write an empty Parquet file so that later jobs can infer the schema.
            self.base.replace(self.base.spark.range(0).drop("id"))
        position = max((delta.last for delta in self._history()), default=0) + 1
        row_count = self._commit(
            build_delta(), _Delta(position, position, _format_change_label(change_id))
        )
        self._keep_deltas_few()
        return row_count

    def _commit(self, df: DataFrame, delta: _Delta) -> int:
        delta_df = conform_to_schema(
            df.withColumn(_POSITION, lit(delta.last)), self._delta_schema
        )
        path = str(self._folder(delta))
        row_count = write_and_count(
            delta_df, lambda out_df: out_df.write.parquet(path, "overwrite")
        )
        base_layout = {
            "schema": self.base.schema,
            "partition_by": self.base.partition_by,
        }
        layout = {"key": self.key, "sequence": self.sequence, **base_layout}
        (self._folder(delta) / _LAYOUT_FILE).write(json.dumps(layout).encode())
        self._receipt(delta).touch()
        return row_count

    def _keep_deltas_few(self) -> None:
        """Enforce ``max_deltas`` by compacting large deltas or merging small ones.

        A merge skips the oldest deltas as long as each is larger than all later ones combined.
        """
        pending = self._pending()
        if len(pending) <= max(self.max_deltas, 1):
            return
        sizes = [self._folder(delta).size() for delta in pending]
        if (
            sum(sizes)
            >= self.fold_share * Location(self.base.spark, self.base.path).size()
        ):
            self.compact()
            return
        while len(pending) > 2 and sizes[0] > sum(sizes[1:]):
            del pending[0], sizes[0]
        self._commit(
            self._latest(pending),
            _Delta(pending[-1].last + 1, pending[0].first, _MERGED),
        )

    def _stored(self) -> DataFrame:
        base_df = self.base.create_if_missing().read()
        if undeclared := set(base_df.columns) - set(
            StructType.fromDDL(self.base.schema).names
        ):
            raise ValueError(
                f"{self.base.path} has undeclared partitions by {min(undeclared)}"
            )
        return base_df

    def _latest(self, deltas: Sequence[_Delta]) -> DataFrame:
        """Return the latest row or tombstone for each key in the given deltas."""
        paths = (str(self._folder(delta)) for delta in deltas)
        df = self.base.spark.read.schema(self._delta_schema).parquet(*paths)
        order_by = [desc(name) for name in (self.sequence, _POSITION) if name]
        return df if len(deltas) == 1 else first_per_key(df, [self.key], order_by)

    def _overrides(self, deltas: Sequence[_Delta]) -> DataFrame:
        """Return the ``_latest`` rows, except where the base row has a higher sequence value."""
        latest_df = self._latest(deltas)
        if not self.sequence:
            return latest_df
        base_df = self._stored().select(self.key, self.sequence)
        matched_df = KeySet.of(latest_df.select(self.key)).matching(base_df, copies=1)
        # Wrap in structs so that null compares lower than any value.
        base_is_newer = struct(f"rival.{self.sequence}") > struct(
            f"new.{self.sequence}"
        )
        is_stale = (
            col(f"rival.{self.key}").eqNullSafe(col(f"new.{self.key}")) & base_is_newer
        )
        return latest_df.alias("new").join(
            matched_df.alias("rival"), is_stale, "left_anti"
        )

    def _history(self) -> list[_Delta]:
        return sorted(map(_Delta.named, self.base.changes("delta_receipts").names()))

    def _pending(self) -> list[_Delta]:
        """Return the deltas that a read must apply, oldest first."""
        pending = self._unfolded()
        self._require_same_key(pending)
        return pending

    def _require_same_key(self, pending: Sequence[_Delta]) -> None:
        layout = self._layout(pending[-1]) if pending else None
        if layout and (layout["key"], layout["sequence"]) != (self.key, self.sequence):
            order = (
                f"the sequence {layout['sequence']}"
                if layout["sequence"]
                else "no sequence"
            )
            raise ValueError(
                f"{self.base.path} has deltas with the key {layout['key']} and {order}"
            )

    def _layout(self, delta: _Delta) -> dict | None:
        layout_file = self._folder(delta) / _LAYOUT_FILE
        return json.loads(layout_file.read()) if layout_file.exists() else None

    def _unfolded(self) -> list[_Delta]:
        pending: list[_Delta] = []
        for delta in self._history():
            pending = [*(older for older in pending if older.last < delta.first), delta]
        return [delta for delta in pending if delta.label != _FOLDED]

    @property
    def _delta_schema(self) -> str:
        return f"{self.base.schema}, {_DELETED} BOOLEAN, {_POSITION} BIGINT"

    def _folder(self, delta: _Delta) -> Location:
        return self.base.changes("deltas") / delta.name

    def _receipt(self, delta: _Delta) -> Location:
        return self.base.changes("delta_receipts") / delta.name


def _format_change_label(change_id: str | int) -> str:
    if not re.fullmatch(r"[\w-]+", str(change_id)):
        raise ValueError(
            f"a change id consists of letters, digits and dashes, unlike {change_id!r}"
        )
    return f"{_CHANGE_PREFIX}{change_id}"
