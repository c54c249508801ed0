"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sheltercast.llm.bpe import PairMerger, TextEncoder
from sheltercast.llm.common import text_buffer


def count_tokens(texts: DataFrame, text_column: str, tokenizer: str, into: str = "n_tokens") -> DataFrame:
    """``texts`` with the number of tokens of ``text_column`` in the column ``into``,
    which replaces one of that name.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (a ``tokenizers`` JSON file);
    it is read once, where the job starts.  No special tokens are added, strings of
    special tokens inside a text count as one token, nothing is cut off.  A null text
    has no tokens.  Rows are handled one by one, so repeated rows and ids, null ids and
    other columns do not matter; an empty table stays empty.
    """
    merger = PairMerger(tokenizer)
    others = [field for field in texts.schema.fields if field.name.lower() != into.lower()]
    schema = T.StructType([*others, T.StructField(into, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(merger)
        for batch in batches:
            _, counts = encoder.encode(*text_buffer(batch.column(text_column)), with_ids=False)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(counts)], names=schema.names)

    return texts.mapInArrow(count, schema)
