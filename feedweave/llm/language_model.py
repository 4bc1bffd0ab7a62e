"""Language-model scores of whole documents.

Word counts come from every training document.  The most frequent words are the
vocabulary of a gated recurrent model; all other words share one entry of it,
and their counts divide that entry's probability among them, so each text gets
a proper log probability.  The model's state is carried from window to window
through the whole text.

Frequent words are looked up where a document is read.  Words below
``FREQUENT_SHARE`` of all tokens are too many to send to every worker: they
leave as hashes and meet their counts in a join.

The recurrent weights are fitted on every training document.  In each of
``ROUNDS`` rounds, tasks train copies of the model on their part of the
documents, and the copies' mean starts the next round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.recurrent import CLASS_WORDS, CLASSES, GatedModel, Trainer
from feedweave.session import new_work_dir

# A word with at least this share of all tokens is frequent; there can be at
# most 1 / FREQUENT_SHARE such words.
FREQUENT_SHARE = 1e-6
ROUNDS = 4
# Parts in which the copies of the recurrent model are averaged.
SLICES = 64
HASH_SEED = 42
# Stands for the end of a text; no word holds white space.
END = b"\n"


def tokens(text: pa.StringScalar) -> list[bytes]:
    """Words (runs of anything but ASCII white space, A-Z as lower case) and
    the end; a null text has only the end."""
    return [*(text.as_py() or "").encode().lower().split(), END]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)`` over all texts, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(tokens(text))
            if len(found) > 1 << 20:
                yield as_batch(found)
                found = Counter()
        yield as_batch(found)

    def as_batch(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (docs.select(text_col).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Vocabulary:
    """Counts of the frequent words, most frequent first, and corpus totals.

    The first ``CLASSES * CLASS_WORDS - 1`` words have numbers of their own in
    the recurrent model; number 0 is every other word.
    """

    def __init__(self, words: list[bytes], counts: list[int], total: int, distinct: int) -> None:
        self.counts = dict(zip(words, counts))
        own = CLASSES * CLASS_WORDS - 1
        self.number = {w: i + 1 for i, w in enumerate(words[:own])}
        self.total, self.distinct = total, distinct
        # Counts plus one of all other words, and of one word never seen.
        self.others = total - sum(counts[:own]) + distinct - len(self.number) + 1

    def entry_counts(self) -> np.ndarray:
        """Occurrences of each entry of the recurrent model."""
        counts = np.zeros(CLASSES * CLASS_WORDS)
        counts[0] = self.others
        counts[1:len(self.number) + 1] = [self.counts[w] for w in self.number]
        return counts

    def numbers(self, found: list[bytes]) -> np.ndarray:
        get = self.number.get
        return np.fromiter((get(w, 0) for w in found), dtype=np.int64, count=len(found))


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and frequent words of ``counts(word, n)``."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("n") >= total * FREQUENT_SHARE).toArrow()
    ranked = sorted(zip(frequent["word"].to_pylist(), frequent["n"].to_pylist()), key=lambda r: (-r[1], r[0]))
    return Vocabulary([w for w, _ in ranked], [n for _, n in ranked], total, distinct)


def train_round(docs: DataFrame, vocabulary: Broadcast, model: GatedModel, text_col: str) -> int:
    """Train copies of the model side by side, each on the texts of one task, and
    set ``model`` to their mean, weighted by words.  Returns the number of words.

    There are as many tasks as run at once, so the copies don't grow in number
    with the corpus.  They are averaged slice by slice where the slices meet."""
    context = docs.sparkSession.sparkContext
    names, weights = list(model.p), context.broadcast(model)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(deepcopy(weights.value))
        for batch in batches:
            trainer.fit([vocabulary.value.numbers(tokens(t)) for t in batch.column(0)])
        if trainer.seen:
            slices = np.array_split(np.concatenate([trainer.model.p[k].ravel() for k in names]), SLICES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([TaskContext.get().partitionId()] * SLICES, pa.int32()),
                 pa.array([trainer.seen] * SLICES, pa.int64()), pa.array([s.tobytes() for s in slices], pa.binary())],
                ["slice", "task", "seen", "weights"])

    def average(copies: pa.Table) -> pa.Table:
        copies = copies.sort_by("task")  # sums of floats depend on the order
        seen = sum(copies["seen"].to_pylist())
        mean = sum(np.frombuffer(w.as_py(), np.float32) * (n.as_py() / seen)
                   for w, n in zip(copies["weights"], copies["seen"]))
        return pa.table({"slice": copies["slice"][:1], "seen": pa.array([seen], pa.int64()),
                         "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    found = (docs.select(text_col).coalesce(context.defaultParallelism)
             .mapInArrow(train, "slice int, task int, seen long, weights binary")
             .groupBy("slice").applyInArrow(average, "slice int, seen long, weights binary")
             .toArrow().sort_by("slice"))
    if not len(found):
        return 0
    flat, at = np.frombuffer(b"".join(found["weights"].to_pylist()), np.float32), 0
    for k in names:
        size = model.p[k].size
        model.p[k] = flat[at:at + size].reshape(model.p[k].shape).copy()
        at += size
    return found["seen"][0].as_py()


def fit_recurrent(docs: DataFrame, vocabulary: Vocabulary, id_col: str, text_col: str) -> tuple[GatedModel, int]:
    """The recurrent model, trained on every text once, and the number of words
    it learned from.  Each round takes its share of the documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    model, seen = GatedModel(vocabulary.entry_counts()), 0
    turn = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(ROUNDS))
    for number in range(ROUNDS):
        seen += train_round(docs.where(turn == number), shared, model, text_col)
    return model, seen


def score_documents(docs: DataFrame, in_training: Column, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``.

    Only rows with ``in_training`` are learned from.  ``base_score`` is the
    add-one unigram log10 probability, ``score`` the recurrent model's.  An
    empty or null text is scored as its end alone.  Word counts and the
    scores of frequent words are written to the shared work folder once.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    training = docs.where(in_training)
    count_words(training, text_col).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    vocabulary = read_vocabulary(counts)
    shared = spark.sparkContext.broadcast(
        (vocabulary, fit_recurrent(training, vocabulary, id_col, text_col)[0]))

    @F.arrow_udf("struct<n_tokens: long, known: long, logs: double, others: long, other_logs: double, "
                 "recurrent: double, rare: array<long>>")
    def score(texts: pa.Array) -> pa.Array:
        import xxhash
        vocabulary, model = shared.value
        count_of = vocabulary.counts.get
        rows, numbers = [], []
        for text in texts:
            found = tokens(text)
            counts = np.fromiter((count_of(w, 0) for w in found), dtype=np.int64, count=len(found))
            own = vocabulary.numbers(found)
            logs = np.log10(counts + 1.0)
            rare = [xxhash.xxh64_intdigest(found[i], HASH_SEED) for i in np.flatnonzero(counts == 0)]
            rows.append((len(found), int((counts > 0).sum()), float(logs.sum()), int((own == 0).sum()),
                         float(logs[own == 0].sum()), np.array(rare, dtype=np.uint64).view(np.int64)))
            numbers.append(own)
        n, known, logs, others, other_logs, rare = zip(*rows) if rows else [[]] * 6
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(known, pa.int64()), pa.array(logs, pa.float64()),
             pa.array(others, pa.int64()), pa.array(other_logs, pa.float64()), pa.array(model.score(numbers)),
             pa.array(rare, pa.list_(pa.int64()))],
            ["n_tokens", "known", "logs", "others", "other_logs", "recurrent", "rare"])

    (docs.select(F.col(id_col), score.asNondeterministic()(F.col(text_col)).alias("s"))
     .select(id_col, F.monotonically_increasing_id().alias("row"), "s.*")
     .write.parquet(f"{work}/frequent"))
    scored = spark.read.parquet(f"{work}/frequent")
    # Counts of rare words by the same hash; words without one were never seen.
    rare_counts = (counts.where(F.col("n") < vocabulary.total * FREQUENT_SHARE)
                   .select(F.xxhash64("word").alias("word"), "n"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(rare_counts, "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    known, logs = F.coalesce("rare_known", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    per_token = math.log10(vocabulary.total + vocabulary.distinct + 1)
    return (scored.drop("rare").join(rare, "row", "left")
            .select(id_col, "n_tokens", (F.col("known") + known).alias("n_known"),
                    F.lit(vocabulary.total).cast("long").alias("train_tokens"),
                    (F.col("logs") + logs - F.col("n_tokens") * per_token).alias("base_score"),
                    (F.col("recurrent") + F.col("other_logs") + logs
                     - F.col("others") * math.log10(vocabulary.others)).alias("score")))
