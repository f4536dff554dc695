"""Turn columns of Python values or arrays into Arrow batches of a Spark schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.words import slices


def map_texts(
    documents: DataFrame, schema: str, fields: pa.Schema, make: Callable[[pa.Array], Mapping[str, Sequence]], size: int = 1 << 20
) -> DataFrame:
    """Apply ``make`` to the texts of every document, a few MB at a time, and keep their doc_id.

    ``make`` returns a column of values for each further field of the schema.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", size):
                made = make(part.column("text"))
                columns = [part.column("doc_id"), *(pa.array(made[f.name], f.type) for f in fields)]
                yield pa.record_batch(columns, schema=pa.schema([pa.field("doc_id", pa.int64()), *fields]))

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(apply, f"doc_id long, {schema}")
