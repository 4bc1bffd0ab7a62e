"""Removal of passages that occur more than once, exact to the byte.

A byte goes when a string of ``length`` bytes around it also starts at another
place, in the same document or another.  Ranking every byte position by its
following bytes, doubling the compared length until ranks are unique, would sort
the whole corpus many times.  Here only chosen positions are ranked, and what is
compared grows round by round up to the full length:

1. Every string of ``length`` bytes is represented by one of its substrings of
   half that length, chosen by its content alone (the smallest hash), so equal
   strings choose equal substrings.  Neighbouring strings mostly share a choice
   and form one cell.  Cells are ranked by a hash of what all their strings
   share; a cell whose rank is unique holds no repeated string and is done.
2. Cells with the same rank whose whole stretch of text is equal, too, are
   repeated throughout and done.  The others, which lie at the edges of repeated
   passages, are split.  Smaller cells share longer strings, so the next round
   compares more bytes, until a cell is a single string of full length.

Copies within a task are settled there, so a text found in a third of all rows
sends at most one row per task and cell to the shuffle.  Hashes of 128 bits
decide equality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.session import new_work_dir

SEGMENT = 1 << 18
# Cells are settled within a task in portions of about this many.
PORTION = 2_000_000
# Up to this many cells (about 50 MB) are broadcast to meet their documents.
MAX_BROADCAST_CELLS = 1_000_000
# Most strings in a cell of each round after the first.
SPLITS = (32, 6, 1)
CELL = {"row": pa.int64(), "start": pa.int32(), "n": pa.int32(), "lead": pa.int32(),
        "shared": pa.int64(), "whole": pa.int64(), "copies": pa.int32()}
CELL_DDL = "row long, start int, n int, lead int, shared long, whole long, copies int"


class RollingHash:
    """Hashes of any substrings of a text of at most ``size`` bytes."""

    def __init__(self, size: int, seed: int):
        rng = np.random.default_rng(seed)
        self.value = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = rng.integers(1, 1 << 60, dtype=np.uint64) * np.uint64(8) + np.uint64(5)
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base)]))

    def read(self, text: np.ndarray) -> None:
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.value[text] * self.power[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.power[len(self.power) - 1 - start]
        return mixed ^ (mixed >> np.uint64(29))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbours, the last of equal ones."""
    low = np.uint64((1 << 32) - 1)
    keys = (values & ~low) | (low - np.arange(len(values), dtype=np.uint64))
    padded = np.full(-(-len(keys) // width) * width, ~np.uint64(0))
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    count = len(keys) - width + 1
    return (low - (np.minimum(to_end[:count], from_start[width - 1:width - 1 + count]) & low)).astype(np.int64)


def runs(*labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal labels."""
    new = np.ones(len(labels[0]), bool)
    new[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in labels])
    start = np.flatnonzero(new)
    return start, np.diff(np.append(start, len(new)))


def settle_copies(cells: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``copies``: for the first of equal cells how many there are, 0 for the others."""
    order = np.lexsort((cells["whole"], cells["shared"]))
    cells = {name: column[order] for name, column in cells.items()}
    copies = np.zeros(len(order), np.int32)
    if len(order):
        first, count = runs(cells["shared"], cells["whole"])
        copies[first] = count
    return cells | {"copies": copies}


class CellFinder:
    """Cells of the strings of ``length`` bytes in batches of documents."""

    def __init__(self, length: int, segment: int):
        self.length, self.core = length, (length + 1) // 2
        self.window = length - self.core + 1
        self.hashes = [RollingHash(segment + 2 * length, seed) for seed in (11, 23)]

    def read(self, text: np.ndarray) -> None:
        for h in self.hashes:
            h.read(text)

    def first_cells(self, inside: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cells ``(start, n, anchor, shared, whole)`` of the text just read.
        ``inside`` tells at which positions a string starts that ends in the same document."""
        grams = np.arange(len(inside) + self.window - 1)
        hashed = self.hashes[0].of(grams, grams + self.core)
        anchor = smallest_in_windows(hashed, self.window)
        start, n = runs(anchor, inside)
        kept = inside[start]
        start, n = start[kept], n[kept]
        anchor = anchor[start]
        return start, n, anchor, hashed[anchor], self.hashes[1].of(start, start + n - 1 + self.length)

    def split(self, start: np.ndarray, n: np.ndarray, anchor: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """The given cells of the text just read, split into cells of at most ``width`` strings."""
        cell = np.repeat(np.arange(len(n)), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + start[cell]
        slot = (anchor[cell] - at) // width
        first, n = runs(cell, slot)
        start, anchor, nearest = at[first], anchor[cell[first]], slot[first] * width
        farthest = np.minimum(nearest + width, self.window) - 1
        return (start, n, anchor, self.hashes[0].of(anchor - nearest, anchor - farthest + self.length),
                self.hashes[1].of(start, start + n - 1 + self.length))


def find_cells(length: int, width: int | None):
    """A function for ``mapInArrow`` from ``(row, text[, cells])`` to settled cells:
    those of whole texts, or with ``width`` the given ones split.  Texts are read in
    overlapping segments, so their length doesn't matter."""
    segment = SEGMENT

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, found, size = CellFinder(length, segment), [], 0

        def portion() -> pa.RecordBatch:
            columns = {name: np.concatenate(c) for name, c in zip(CELL, zip(*found))}
            columns = settle_copies(columns)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[name].view(np.int64) if kind == pa.int64() else columns[name].astype(np.int32))
                 for name, kind in CELL.items()], list(CELL))

        for batch in batches:
            rows = batch.column(0).to_numpy()
            texts = batch.column(1).cast(pa.large_binary())
            ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            text = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
            begins, sizes = ends[:-1] - ends[0], np.diff(ends)
            if width is None:
                whole = np.maximum(sizes - length + 1, 0)
                inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([whole, sizes - whole], 1).ravel())
                wanted = range(0, len(text) - length + 1, segment)
            else:
                given = batch.column(2)
                at, n, lead = (x.to_numpy().astype(np.int64) for x in given.flatten().flatten())
                at = at + np.repeat(begins, given.value_lengths().to_numpy())
                order = np.argsort(at, kind="stable")
                at, n, lead = at[order], n[order], lead[order]
                wanted = np.unique(at // segment) * segment
            for base in wanted:
                finder.read(text[base:base + segment + 2 * length])
                if width is None:
                    cells = finder.first_cells(inside[base:min(base + segment, len(text) - length + 1)])
                else:
                    here = slice(*np.searchsorted(at, [base, base + segment]))
                    cells = finder.split(at[here] - base, n[here], at[here] + lead[here] - base, width)
                start, count, anchor, shared, stretch = cells
                document = np.searchsorted(begins, start + base, side="right") - 1
                found.append((rows[document], start + base - begins[document], count, anchor - start, shared, stretch))
                size += len(start)
                if size >= PORTION:
                    yield portion()
                    found, size = [], 0
        if found:
            yield portion()

    return find


def compare_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(repeated, undecided)`` of settled ``cells``, both ``(row, start, n, lead)``.

    Repeated cells hold only strings that occur elsewhere.  Undecided are one of
    each kind of cells that share a rank but not their whole text.
    """
    place = ["row", "start", "n", "lead"]
    ranked = cells.where("copies > 0")
    ranks = (ranked.groupBy("shared").agg(F.count(F.lit(1)).alias("rows"), F.min("whole").alias("low"),
                                          F.max("whole").alias("high"))
             .where("rows > 1").select("shared", (F.col("low") < F.col("high")).alias("mixed")))
    # At most one row of each kind per task portion: small groups.
    kinds = ranked.join(ranks, "shared").groupBy("shared", "whole").agg(
        F.first("mixed").alias("mixed"), F.sum("copies").alias("copies"),
        F.collect_list(F.struct(*place)).alias("cells"))
    repeated = cells.where("copies <> 1").select(*place).unionByName(
        kinds.where("copies > 1").select(F.inline("cells")))
    return repeated, kinds.where("mixed").select(F.col("cells")[0].alias("c")).select("c.*")


def repeated_spans(docs: DataFrame, length: int, text_col: str = "text") -> DataFrame:
    """``(row, spans)``: for rows of ``docs``, numbered as ``number_rows`` does, the
    stretches ``(start, n)`` in which every string of ``length`` bytes occurs elsewhere, too."""
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-passages")
    texts = number_rows(docs).select("row", F.col(text_col).alias("text"))
    texts = texts.where(F.octet_length("text") >= length)
    source, repeated = texts, []
    for number, width in enumerate((None, *SPLITS)):
        source.mapInArrow(find_cells(length, width), CELL_DDL).write.parquet(f"{work}/cells-{number}")
        done, undecided = compare_cells(spark.read.schema(CELL_DDL).parquet(f"{work}/cells-{number}"))
        repeated.append(done.select("row", "start", "n"))
        if width == 1:
            break
        undecided.write.parquet(f"{work}/undecided-{number}")
        undecided = spark.read.schema(undecided.schema).parquet(f"{work}/undecided-{number}")
        few = undecided.count() <= MAX_BROADCAST_CELLS
        lists = undecided.groupBy("row").agg(F.collect_list(F.struct("start", "n", "lead")).alias("cells"))
        source = texts.join(F.broadcast(lists) if few else lists, "row")
    everything = repeated[0]
    for part in repeated[1:]:
        everything = everything.unionByName(part)
    return everything.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``row``, the same on every reading of a stored table."""
    return docs.withColumn("row", F.monotonically_increasing_id())


def cut_text(text, spans, length: int):
    """What is left of ``text`` without ``spans``, and how much went."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = []
        for text, cells in zip(texts, spans):
            if not cells.is_valid:
                found.append(None)
                continue
            start, n = (x.to_numpy() for x in cells.values.flatten())
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate((start + n - 1 + length)[order])
            new = np.append(True, start[1:] > end[:-1])
            first, last = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
            raw, kept, at = text.as_buffer(), [], 0
            for a, b in zip(first.tolist(), last.tolist()):
                kept.append(raw[at:a])
                at = b
            kept.append(raw[at:])
            found.append({"kept": b"".join(kept), "n_removed": int((last - first).sum()), "n_spans": len(first)})
        return pa.array(found, pa.struct({"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    return cut(text, spans)


def remove_repeated(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``kept`` (the bytes left of each text), ``n_removed`` bytes
    and ``n_spans``, the number of stretches removed.

    Every row stays, also one that loses its whole text.  A null text counts as
    empty, and one shorter than ``length`` bytes stays whole.  Repeated rows are
    copies of each other, so both lose their texts.  Columns named like the new ones are
    replaced.  ``docs`` is read several times and must give the same rows each time, as
    a stored table does.
    """
    spans = repeated_spans(docs, length, text_col).withColumnRenamed("row", "__row")
    raw = F.col(text_col).cast("binary")
    found = (docs.withColumn("__row", F.monotonically_increasing_id()).join(spans.withColumnRenamed("spans", "__spans"), "__row", "left")
             .withColumn("__cut", cut_text(F.when(F.col("__spans").isNotNull(), raw), F.col("__spans"), length)))
    return found.withColumns({
        "kept": F.coalesce(F.col("__cut.kept"), raw, F.lit(b"")),
        "n_removed": F.coalesce("__cut.n_removed", F.lit(0).cast("long")),
        "n_spans": F.coalesce("__cut.n_spans", F.lit(0).cast("long"))}).drop("__row", "__spans", "__cut")
