"""Near-duplicate documents by SimHash fingerprint.

A document's 64-bit fingerprint summarises its word shingles, so similar texts
differ in few bits.  Documents whose fingerprints differ in at most ``radius``
bits are linked, and linked documents form a component.

Finding the links: distinct fingerprints are cut into ``radius + 2`` blocks of
bits.  Two fingerprints within the radius agree in at least two blocks, so for
every pair of blocks, fingerprints with equal bits there form a shard, and
every link lies within some shard.  A shard's fingerprints are put into a
BK-tree, whose children are keyed by their distance to the parent, and a lookup
follows only the edges that can lead within the radius.  A shard reports each
fingerprint's link to its group, not all pairs, so a large group of copies
yields as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.operators.components import connected_components
from feedweave.operators.skew import split_hot_join
from feedweave.session import checkpointed

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: bit k is set when it is set in more than
    half of the XXH64 hashes of all shingles, repeated ones included.  Words are
    runs of anything but ASCII white space, A-Z count as lower case.  A text
    with fewer words than a shingle is one shingle; without words it is 0."""
    import xxhash
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle_words, len(words))
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array([hash64(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())],
                      dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        set_bits += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py() or "", shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return compute.asNondeterministic()(text)


class BKTree:
    """Fingerprints by Hamming distance: a node's children are keyed by their
    distance to it, and by the triangle inequality only children whose key is
    within ``radius`` of the query's distance can hold a match."""

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.root: tuple[int, dict] | None = None

    def near(self, value: int) -> list[int]:
        """All stored fingerprints within the radius of ``value``."""
        found, todo = [], [self.root] if self.root else []
        while todo:
            node, children = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= self.radius:
                found.append(node)
            for key, child in children.items():
                if abs(key - distance) <= self.radius:
                    todo.append(child)
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node, children = self.root
        while node != value:
            distance = (node ^ value).bit_count()
            if distance not in children:
                children[distance] = (value, {})
                return
            node, children = children[distance]


def shard_links(values: Iterable[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the fingerprints of one shard as the radius does:
    each link joins two groups that were apart so far, so there are fewer links
    than fingerprints."""
    tree, group = BKTree(radius), {}

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = group[group[value]]
            value = group[value]
        return value

    for value in values:
        group[value] = value
        for other in tree.near(value):
            a, b = top(value), top(other)
            if a != b:
                group[a] = b
                yield value, other
        tree.add(value)


def block_masks(blocks: int) -> list[int]:
    """Bit masks of each pair of the ``blocks`` equal parts of 64 bits."""
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(a, b)`` links between distinct values of ``fingerprints(fp)`` that
    give the same components as all pairs within ``radius`` bits would."""
    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by shard; one shard may span several batches.
        shard, values = None, []

        def links(found: list[np.ndarray]) -> list[tuple[int, int]]:
            return list(shard_links(np.concatenate(found).view(np.uint64).tolist(), radius))

        for batch in batches:
            which, keys, fps = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero((np.diff(which) != 0) | (np.diff(keys) != 0)) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(fps)]):
                if (which[a], keys[a]) != shard:
                    if sum(map(len, values)) > 1:
                        out += links(values)
                    shard, values = (which[a], keys[a]), []
                values.append(fps[a:b])
            yield as_batch(out)
        if sum(map(len, values)) > 1:
            yield as_batch(links(values))

    def as_batch(rows: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(rows, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("key"))
                      for i, m in enumerate(block_masks(radius + 2))])
    return (fingerprints.select("fp", F.explode(masks).alias("shard"))
            .select("shard.mask", "shard.key", "fp")
            .repartition("mask", "key").sortWithinPartitions("mask", "key", "fp")
            .mapInArrow(search, "a long, b long"))


def frequent(nodes: DataFrame) -> list[int]:
    """Fingerprints of ``nodes(fp, n)`` that more than an average shuffle partition's share of all
    documents have, or more than 1% if that is less.  There are never more than
    the number of shuffle partitions, or 100."""
    share = max(100, int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    total = nodes.agg(F.sum("n")).first()[0] or 0
    return [r["fp"] for r in nodes.where((F.col("n") * share > total) & (F.col("n") > share)).select("fp").collect()]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per input row: ``id_col``, ``fp`` (signed 64-bit fingerprint)
    and ``component_id``, the smallest id reachable over links.

    Documents with equal fingerprints are one node of the link graph, so
    exact copies cost nothing.  Texts without words share fingerprint 0 and
    are linked like any other.  A row without an id belongs to its component
    but never names it; a component of such rows has a null ``component_id``.
    """
    marked = checkpointed(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    nodes = checkpointed(marked.groupBy("fp").agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("n")))
    groups = connected_components(near_links(nodes.select("fp"), radius))
    # Only fingerprints with a link are in ``groups``; the others stand alone.
    linked = groups.join(nodes, groups["node"] == nodes["fp"]).select("fp", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    named = linked.join(smallest, "component").select("fp", "linked_id")
    components = (nodes.join(named, "fp", "left")
                  .select("fp", F.coalesce("linked_id", "first_id").alias("component_id")))
    # The documents of a fingerprint that very many share are spread over tasks.
    return (split_hot_join(marked, components, "fp", hot=frequent(nodes))
            .select(id_col, "fp", "component_id"))


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with the document of the smallest id of each component.

    Rows without an id can't be told apart and stay.  Rows that repeat the
    kept id stay with it.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
