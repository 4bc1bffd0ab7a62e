"""Packing whole documents into training sequences of fixed length.

How many pieces of each length there are is all that matters for a good
packing, and that histogram has at most ``capacity`` entries for any corpus.
The sequences are therefore planned on the histogram: a linear program over
configurations (which lengths fill a sequence together) is solved by
multiplicative weights, where a knapsack finds the cheapest full configuration
at the current prices; its solution is rounded down, and what is left goes to
the fullest sequence with room.  Pieces are then numbered within their length
and look up their place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm import vocabulary
from feedweave.session import checkpointed

BATCH_BYTES = 1 << 24
# Rounds of the linear program, and how fast a length gets dearer as it is used.
ROUNDS = 400
STEP = 3.0
# Pieces that the last step places one by one; beyond that it places groups.
SINGLE_PIECES = 50_000


def cut_into_pieces(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity`` tokens.

    A document is its text's ids by the byte-level tokenizer at ``path``
    followed by ``end_id``; a null text is empty.  Documents that fit stay
    whole.  Longer ones are cut so that all pieces but the first are full.
    Columns: ``id_col``, ``piece`` from 0, ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit).
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary.byte_level_encoding(path) is None:
            raise ValueError(f"{path} is not a byte-level tokenizer file")
        end = np.array([end_id], dtype=np.uint32)
        names = [id_col, "piece", "start", "length", "ids"]
        for batch in batches:
            kind = batch.schema.field(0).type
            rows, size = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                parts = [vocabulary.byte_level_ids(path, p)
                         for p in vocabulary.segments(text.as_py() or "")]
                ids = np.concatenate([*parts, end]).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc.as_py(), k, a, b - a, ids[a:b].tobytes()))
                size += 4 * len(ids)
                if size >= BATCH_BYTES:
                    yield _batch(rows, kind, names)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, kind, names)

    def _batch(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
        types = [kind, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


def cheapest_configuration(lengths: np.ndarray, costs: np.ndarray, capacity: int) -> Counter | None:
    """The multiset of ``lengths`` (ascending) that fills ``capacity`` exactly
    at the lowest total cost, by dynamic programming; None when none fills it."""
    total = np.full(capacity + 1, np.inf)
    last = np.full(capacity + 1, -1)
    total[0] = 0
    for size in range(int(lengths[0]), capacity + 1):
        fitting = int(np.searchsorted(lengths, size, side="right"))
        options = total[size - lengths[:fitting]] + costs[:fitting]
        last[size] = options.argmin()
        total[size] = options[last[size]]
    if not np.isfinite(total[capacity]):
        return None
    found, size = Counter(), capacity
    while size:
        found[int(lengths[last[size]])] += 1
        size -= int(lengths[last[size]])
    return found


def fractional_plan(demand: Counter, capacity: int, rounds: int = ROUNDS) -> list[tuple[Counter, float]]:
    """Full configurations and how often to use each.

    The linear program asks for as many full sequences as the pieces allow.  A
    length's price rises exponentially with the share of its pieces that is
    used, so each round's cheapest configuration turns to what is plentiful;
    it takes half of what its scarcest length has left.
    """
    lengths = np.array(sorted(demand))
    pieces = np.array([demand[int(n)] for n in lengths], dtype=float)
    used, plan = np.zeros(len(lengths)), []
    for _ in range(rounds):
        found = cheapest_configuration(lengths, np.exp(STEP * used / pieces) / pieces, capacity)
        if found is None:
            break
        at = np.searchsorted(lengths, list(found))
        counts = np.array(list(found.values()), dtype=float)
        times = float(((pieces[at] - used[at]) / counts).min()) / 2
        used[at] += counts * times
        plan.append((found, times))
    return plan


def fullest_fit(demand: Counter, capacity: int) -> list[Counter]:
    """Longest piece first, each into the fullest sequence with room for it."""
    rooms: list[int] = []
    by_room: dict[int, list[Counter]] = {}
    for length in sorted(demand, reverse=True):
        for _ in range(demand[length]):
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms.pop(at)
                found = by_room[room].pop()
            else:
                room, found = capacity, Counter()
            found[length] += 1
            insort(rooms, room - length)
            by_room.setdefault(room - length, []).append(found)
    return [found for group in by_room.values() for found in group]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """``(configuration, times)`` pairs that hold exactly the pieces of
    ``histogram`` (length to count).

    What rounding down leaves over is placed longest first.  Very many left
    pieces are placed in equal groups of each length, then the rest of that
    division, so the work and the number of pairs are bounded for any corpus.
    """
    left = Counter({int(k): int(v) for k, v in histogram.items() if v > 0})
    plan: Counter = Counter()

    def use(found: Counter, times: int) -> None:
        if times > 0:
            plan[tuple(sorted(found.items()))] += times
            left.subtract({k: c * times for k, c in found.items()})

    for found, times in fractional_plan(left, capacity) if left else []:
        use(found, min([int(times), *(left[k] // c for k, c in found.items())]))
    while +left:
        group = max(1, left.total() // SINGLE_PIECES)
        for found in fullest_fit(Counter({k: n // group for k, n in left.items()}), capacity):
            use(found, group)
    return [(Counter(dict(found)), times) for found, times in plan.items()]


def place_table(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Where the pieces of each length go, as rows sorted by ``(length,
    first)``: from number ``first`` on, ``per`` pieces of this length stand in
    each sequence from ``sequence`` on, the first of them at ``offset``."""
    rows, numbered, sequence = [], Counter(), 0
    for found, times in plan:
        offset = 0
        for length, per in sorted(found.items(), reverse=True):
            rows.append((length, numbered[length], sequence, per, offset))
            numbered[length] += per * times
            offset += length * per
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``.

    Each piece (``length`` between 1 and ``capacity``) gets a place of its own;
    places in a sequence follow each other without a gap from 0.  The rows are
    written once to the shared checkpoint folder, which fixes their numbering
    within a length even when a task runs again.  No group is ordered as a
    whole: rows are numbered within (partition, length), and the counts of
    earlier partitions are added.
    """
    spark = pieces.sparkSession
    rows = checkpointed(pieces.drop("sequence_id", "offset")).withColumn("__part", F.spark_partition_id())
    counts = checkpointed(rows.groupBy("__part", "length").agg(F.count(F.lit(1)).alias("__n")))
    histogram = {r["length"]: r["n"] for r in
                 counts.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(place_table(plan_sequences(histogram, capacity)))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, number))
        table = places.value
        wide = int(table[:, 1].max()) + int(number.max(initial=0)) + 1
        at = np.searchsorted(table[:, 0] * wide + table[:, 1], length * wide + number, side="right") - 1
        _, first, sequence, per, offset = table[at].T
        since = number - first
        return pa.StructArray.from_arrays(
            [pa.array(sequence + since // per), pa.array(offset + since % per * length)],
            ["sequence_id", "offset"])

    earlier = (Window.partitionBy("length").orderBy("__part")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("__part", "length",
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    in_part = Window.partitionBy("__part", "length").orderBy(F.monotonically_increasing_id())
    return (rows.withColumn("__number", F.row_number().over(in_part) - 1)
            .join(before, ["__part", "length"])
            .withColumn("__place", place(F.col("length"), F.col("__number") + F.col("__before")))
            .select(*[c for c in rows.columns if c != "__part"], "__place.*"))
