"""Changes to several tables that hold after a stop at any point.

A change is prepared before a table is touched: the new content of every partition that
it alters is written to a folder of its own. Then the journal notes the change, the
tables get their partitions, and the journal notes the end. Whoever opens the journal
first repeats a change that has no end. Partitions are overwritten, so that does no harm.

Like every table here, one with a journal has a single writer: after a stop, run the same
job again before another one writes to its tables. Prepared folders stay after the end.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faregate.plans.warehouse import ensure_table, overwrite_partitions, partition_path

log = logging.getLogger(__name__)

_PART = "struct<table: string, rows: string, partition_by: array<string>, emptied: array<string>>"
NOTES = f"change string, place int, state string, parts array<{_PART}>"
PREPARED = "prepared"
DONE = "done"


@dataclass(frozen=True)
class Replacement:
    """The new content of partitions of one table. Days of ``emptied`` that have no rows end empty."""

    table: str
    partition_by: Sequence[str]
    rows: DataFrame
    emptied: Iterable[dict[str, date | str]] = ()


class Journal:
    """The changes made to a set of tables, kept in a folder beside them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.notes = f"{folder}/notes"
        ensure_table(spark, self.notes, self._note([]).schema)
        self.finish()

    def _note(self, rows: list[tuple]) -> DataFrame:
        return self.spark.createDataFrame(rows, NOTES)

    def _write_note(self, change: str, place: int, state: str, parts: list) -> None:
        self._note([(change, place, state, parts)]).coalesce(1).write.mode("append").parquet(self.notes)

    def _read_notes(self) -> DataFrame:
        return self.spark.read.schema(NOTES).parquet(self.notes)

    def finish(self) -> None:
        """Repeat changes that were prepared but have no end, in their order."""
        notes = self._read_notes()
        ended = notes.where(F.col("state") == DONE).select("change")
        for note in notes.where(F.col("state") == PREPARED).join(ended, "change", "left_anti").orderBy("place").collect():
            log.warning("finishing change %s", note["change"])
            self._apply(note["change"], note["place"], note["parts"])

    def change(self, *replacements: Replacement) -> None:
        """Replace partitions of several tables: all of them, or after a stop, once the journal is opened again."""
        change = uuid.uuid4().hex
        parts = []
        for i, part in enumerate(replacements):
            rows = f"{self.folder}/changes/{change}/{i}"
            part.rows.write.parquet(rows)
            cleared = [partition_path("", **values).lstrip("/") for values in part.emptied]
            if cleared:
                names = list(part.partition_by)
                held = self.spark.read.parquet(rows).select(names).distinct().collect()  # one row per partition
                filled = {partition_path("", **r.asDict()).lstrip("/") for r in held}
                cleared = [p for p in cleared if p not in filled]
            parts.append((part.table, rows, list(part.partition_by), cleared))
        place = (self._read_notes().agg(F.max("place")).first()[0] or 0) + 1
        self._write_note(change, place, PREPARED, parts)
        self._apply(change, place, [Row(table=t, rows=r, partition_by=p, emptied=e) for t, r, p, e in parts])

    def _apply(self, change: str, place: int, parts: Sequence[Row]) -> None:
        for part in parts:
            rows = self.spark.read.parquet(part["rows"])
            overwrite_partitions(rows, part["table"], part["partition_by"])
            for path in part["emptied"]:
                rows.drop(*part["partition_by"]).limit(0).write.mode("overwrite").parquet(f"{part['table']}/{path}")
        self._write_note(change, place, DONE, [])
