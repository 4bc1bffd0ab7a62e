"""Rule-based quality filter with a guaranteed limit on false rejections.

Simple measures of a text (share of symbols, capitals, repeated lines and
repeated phrases) separate junk from prose, but where to cut depends on the
corpus.  The cut-offs are chosen on labelled documents: a cut-off is admitted
only if an exact binomial bound proves that it rejects at most a given share of
good documents of its length band.  The allowed error is divided among rules
and bands (Bonferroni).  Within each of these, cut-offs are tested from the
mildest to the strictest and the search ends at the first that fails; such a
fixed sequence keeps the whole allowed error for every test, so the guarantee
holds for the strictest one admitted.  Without enough labels nothing is admitted
and nothing is rejected by that rule.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Symbols that prose hardly uses.
SYMBOLS = "#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
ASCII_SPACE = " \t\n\v\f\r"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A good document is rejected with at most this probability by all rules
# together, in every length band, at this confidence.
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95
# Cut-offs tried per rule: 1 / GRID, 2 / GRID, ..., 1.
GRID = 100
# Lengths in words at which a new band starts.
BAND_STARTS = [200, 1000]

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
MEASURE_TYPE = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])


def repeated_words(words: list[bytes]) -> int:
    """Words covered by runs of three words that occur at least twice."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    found = Counter(runs)
    covered = end = 0
    for i, run in enumerate(runs):
        if found[run] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure_text(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text.  Words are runs of anything but
    ASCII white space; only lines with a word count."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(raw) - len(raw.translate(None, CAPITALS)))


@F.arrow_udf(MEASURE_TYPE)
def _measures(texts: pa.Array) -> pa.Array:
    rows = [measure_text(t.as_py() or "") for t in texts]
    columns = zip(*rows) if rows else [[] for _ in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def measures(text: Column) -> Column:
    """``MEASURES`` of a text as a struct; null counts as empty."""
    # Declared non-deterministic so that filters on the result don't measure again.
    return _measures.asNondeterministic()(text)


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def rule_values(m: Column) -> dict[str, Column]:
    """What the rules look at; higher is worse."""
    return {"symbols": _share(m["n_symbols"], m["word_chars"]),
            "capitals": _share(m["n_capitals"], m["word_chars"]),
            "repeated_lines": _share(m["n_dup_lines"], m["n_lines"]),
            "repeated_words": _share(m["n_repeat_words"], m["n_words"])}


def length_band(m: Column) -> Column:
    """The number of the document's length band, from 0."""
    return sum((m["n_words"] >= start).cast("int") for start in BAND_STARTS)


def fails_base(m: Column) -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X of ``n`` trials with chance ``p``."""
    logs = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1))
    return min(1.0, math.fsum(map(math.exp, logs)))


def admissible_cutoff(good: dict[int, int], limit: float, error: float) -> int | None:
    """The lowest grid step whose false-rejection rate is proven to be at most
    ``limit``, with chance ``error`` of being wrong.

    ``good`` counts good documents by grid step of their value.  The exact test
    of "the rate exceeds ``limit``" rejects when so few false rejections as
    seen would be that unlikely.  Steps are tested in a fixed order that ends at
    the first failure, so a wrong cut-off needs the first true hypothesis to be
    rejected, which has chance ``error`` however many steps there are.
    """
    n, rejected, lowest = sum(good.values()), 0, None
    for step in range(GRID, 0, -1):
        rejected += good.get(step, 0)
        if rejected > n * limit or chance_of_at_most(rejected, n, limit) > error:
            break
        lowest = step
    return lowest


def choose_cutoffs(measured: DataFrame) -> dict[tuple[str, int], float]:
    """Cut-off by (rule, length band) from ``measured(m, good)``: measures and
    whether the document is labelled good.  Only counts by rule, band and grid
    step come to the driver, the same number for any corpus."""
    m = F.col("m")
    values = rule_values(m)
    steps = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"),
                                         F.least(F.floor(v * GRID), F.lit(GRID)).cast("int").alias("step"))
                                for rule, v in values.items()]))
    counts = (measured.where(F.col("good") & ~fails_base(m))
              .select(length_band(m).alias("band"), steps.alias("s"))
              .groupBy("band", "s.rule", "s.step").count().collect())
    good: dict[tuple[str, int], dict[int, int]] = {}
    for row in counts:
        good.setdefault((row["rule"], row["band"]), {})[row["step"]] = row["count"]
    tests = len(values) * (len(BAND_STARTS) + 1)
    cutoffs = {key: admissible_cutoff(steps, MAX_FALSE_REJECTION / len(values), (1 - CONFIDENCE) / tests)
               for key, steps in good.items()}
    return {key: step / GRID for key, step in cutoffs.items() if step is not None}


def passes(m: Column, cutoffs: dict[tuple[str, int], float]) -> Column:
    """Whether a document passes the base rules and all cut-offs."""
    values, kept = rule_values(m), ~fails_base(m)
    for (rule, band), cutoff in sorted(cutoffs.items()):
        kept = kept & ~((length_band(m) == band) & (F.floor(values[rule] * GRID) >= round(cutoff * GRID)))
    return kept


def good_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``id_col`` and ``good``, once per labelled id; contradicting labels
    count as not good, rows without id or label are ignored."""
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(id_col).agg((F.min(label_col) == 1).alias("good")))


def drop_rejected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Cut-offs come from the labelled ones among ``docs``.  Rows with a null id
    are judged like any other.  An empty table stays empty.
    """
    measured = docs.select(id_col, measures(F.col(text_col)).alias("m"))
    cutoffs = choose_cutoffs(measured.join(good_labels(labels, id_col), id_col))
    own = "__measures"
    return (docs.withColumn(own, measures(F.col(text_col)))
            .where(passes(F.col(own), cutoffs)).drop(own))
