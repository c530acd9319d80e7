"""Columns computed from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that no name can clash with
    those that an operator adds; ``select("row.*")`` unpacks it.
    """
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")


def add_text_columns(
    docs: DataFrame, text: str, added: dict[str, str], compute: Callable[[pa.Array], list[pa.Array]], keep_text: bool = False
) -> DataFrame:
    """``docs`` with the columns ``added`` (name to type), which ``compute``
    gives for an array of texts. Columns of these names are replaced, and the
    text itself is left out unless ``keep_text``.
    """
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in added and (keep_text or c != text)))
    row = whole_row(rest) if rest.columns else F.lit(None).cast("boolean").alias("row")
    sent = docs.select(row, F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *compute(batch.column(1))], names=["row", *added])

    schema = sent.select("row", *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema
    found = sent.mapInArrow(run, schema)
    return found.select("row.*", *added) if rest.columns else found.select(*added)
