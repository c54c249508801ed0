"""Shared pieces of the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheltercast.sources.layers import checkpoint_root

#: A word: characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Stands for a null document id while rows are matched by id; sorts last.
NO_ID = 2**63 - 1


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the session's shared checkpoint folder and read from there."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``id``, ``tie`` and ``text`` of ``docs``; a null text is empty.

    ``tie`` is a hash of the text: rows that share an id but not the text stay apart.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(text).alias("tie"),
        text.alias("text"),
    )


def original_id(name: str = "id") -> Column:
    """The document id behind a matched key: null again where it was null."""
    return F.when(F.col(name) != NO_ID, F.col(name))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column back to back, and where each text starts (one more than texts)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def integers(column: pa.Array) -> np.ndarray:
    """A column without nulls as a numpy array."""
    return column.to_numpy(zero_copy_only=False)
