"""Token counts of whole documents.

Only lengths leave the Python workers.  Long texts are cut at places no token
reaches across, and the parts are encoded in batches of about equal size in
characters, so neither one very long text nor many of them fill the memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm import vocabulary

BATCH_CHARS = 1 << 20


def balanced_batches(texts: Iterable[str], limit: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Segments of all texts in batches of about ``limit`` characters, each
    with the positions of the texts that its segments belong to."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in vocabulary.segments(text):
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= limit:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def token_count(text: Column, path: str) -> Column:
    """Tokens of ``text`` by the tokenizer file at ``path``; null counts as
    empty.  Strings of special tokens inside a text are treated as the file's
    library treats them by default."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = np.zeros(len(texts), dtype=np.int64)
        encode = vocabulary.segment_counter(path)
        for rows, parts in balanced_batches(t.as_py() or "" for t in texts):
            np.add.at(lengths, rows, encode(parts))
        return pa.array(lengths)

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 512, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  Every row is kept; existing columns of these
    names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(text).cast("long"),
                                "n_tokens": token_count(F.col(text_col), path)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
