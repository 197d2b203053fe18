"""A write-ahead journal with the before and after images of the rows a numbered change affects.

An entry is written before its change is applied, and becomes visible only once the table commits
that change. A job that fails in between leaves no visible entry, and the retry writes a new one.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.operators.key_sets import KeySet
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import conform_to_schema

# 1 for an inserted row and -1 for a deleted row. An update is recorded as one of each.
SIGN = "_sign"
CHANGE_NO = "_change_no"


@dataclass(frozen=True)
class Journal:
    """A table's change journal. Until it is started, it records nothing and adds no overhead."""

    table: KeyedTable

    def start(self) -> None:
        """Enable journaling for all subsequent changes."""
        if self.table.sequence:
            raise ValueError(
                "a table with a sequence keeps no journal: a new row may not count"
            )
        self._index.make_folder()

    def record_batch(self, batch: DataFrame, change_no: int) -> None:
        """Record the rows that are about to be upserted, and the rows they overwrite."""
        if self._awaits(change_no):
            incoming = conform_to_schema(batch, self.table.base.schema).distinct()
            keys = KeySet.of(incoming.select(self.table.key))
            before_images = with_sign(keys.matching(self.table.read(), copies=1), -1)
            self._record(before_images.unionByName(with_sign(incoming, 1)), change_no)

    def record_delete(self, condition: Column, change_no: int) -> None:
        """Record the rows that are about to be deleted."""
        if self._awaits(change_no):
            self._record(with_sign(self.table.read().filter(condition), -1), change_no)

    def changes(self) -> list[str]:
        """Return the ids of the committed changes that have a journal entry, in commit order."""
        recorded = set(self._index.names())
        return [
            change_id for change_id in self.table.change_ids() if change_id in recorded
        ]

    def read(self, change_ids: Sequence[str]) -> DataFrame:
        """Read the journal rows of the given changes, each with its ``SIGN`` and ``CHANGE_NO``."""
        base = self.table.base
        paths = (
            str(self._entry((self._index / change_id).read().decode()))
            for change_id in change_ids
        )
        schema = f"{base.schema}, {SIGN} INT, {CHANGE_NO} BIGINT"
        return base.spark.read.schema(schema).parquet(*paths)

    def _awaits(self, change_no: int) -> bool:
        return self._index.exists() and not self.table.has_change(change_no)

    def _record(self, df: DataFrame, change_no: int) -> None:
        attempt_id = uuid.uuid4().hex
        entry_df = df.withColumn(CHANGE_NO, lit(change_no).cast("bigint"))
        entry_df.write.parquet(str(self._entry(attempt_id)))
        (self._index / str(change_no)).write(attempt_id.encode())

    @property
    def _index(self) -> Location:
        """The index folder: one file per change, pointing to the folder of its latest attempt."""
        return self.table.base.changes("journal") / "index"

    def _entry(self, attempt_id: str) -> Location:
        return self.table.base.changes("journal") / attempt_id


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    """Add a ``SIGN`` column with the given value."""
    return df.withColumn(SIGN, lit(sign))
