"""Text-quality classifier: naive Bayes support vectors.

A text is described by which n-grams occur in it: byte trigrams, hashed into a
fixed table, and one mark for a word standing three times in a row.  Each
n-gram's indicator is scaled by the log ratio of its share among good and bad
training texts, and a linear hinge-loss model is fitted to the scaled
indicators by dual coordinate descent.  A sigmoid fitted to texts kept out of
that step turns the margin into a probability.

Only the text enters a score.  Training uses at most ``MAX_TRAINING_ROWS``
labelled rows, chosen by a hash of their id; scoring covers every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TRAINING_ROWS = 8_000
TABLE_BITS = 18
REPEATED_WORD = 1 << TABLE_BITS
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 10
SEED = 11


class NGrams:
    """Finds the distinct n-grams of texts; keeps a scratch table between calls."""

    def __init__(self) -> None:
        self._last_seen = np.zeros(REPEATED_WORD, dtype=np.int64)

    def __call__(self, text: str) -> np.ndarray:
        """Table positions of the n-grams in ``text``, each once."""
        raw = text.encode()
        b = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
        codes = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
        slots = codes * np.uint32(2654435761) >> np.uint32(32 - TABLE_BITS)
        order = np.arange(len(slots))
        self._last_seen[slots] = order
        found = slots[self._last_seen[slots] == order].astype(np.int32)
        words = raw.split()
        if any(a == b == c for a, b, c in zip(words, words[1:], words[2:])):
            found = np.append(found, np.int32(REPEATED_WORD))
        return found


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum()) / max(1.0, len(grams)) ** 0.5 + self.bias

    def probability(self, grams: np.ndarray) -> float:
        return 1.0 / (1.0 + float(np.exp(-np.clip(self.slope * self.margin(grams) + self.shift, -500, 500))))


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per n-gram, the log ratio of its smoothed shares in good and bad texts."""
    shares = []
    for wanted in (True, False):
        counts = np.full(REPEATED_WORD + 1, SMOOTHING)
        for i in np.flatnonzero(good == wanted):
            counts[texts[i]] += 1
        shares.append(counts / ((good == wanted).sum() + 2 * SMOOTHING))
    return np.log(shares[0] / shares[1])


def fit_hinge(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model over indicators scaled by
    ``ratios``, by coordinate descent on its dual."""
    rng = np.random.default_rng(SEED)
    sign = np.where(good, 1.0, -1.0)
    rows = [ratios[t] / max(1.0, len(t)) ** 0.5 for t in texts]
    squares = [float(x @ x) + 1.0 for x in rows]
    weights, bias, dual = np.zeros(len(ratios)), 0.0, np.zeros(len(texts))
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            slack = sign[i] * (weights[texts[i]] @ rows[i] + bias) - 1
            updated = min(max(dual[i] - slack / squares[i], 0.0), COST)
            step = (updated - dual[i]) * sign[i]
            if step:
                weights[texts[i]] += step * rows[i]
                bias += step
                dual[i] = updated
    return weights * ratios, bias


def fit_sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the sigmoid that maps margins to the chance of being
    good, by Newton's method on smoothed targets."""
    n_good, n_bad = int(good.sum()), int((~good).sum())
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * at
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        at -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_model(texts: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on four fifths of the rows, the sigmoid on the others.  With fewer
    than two rows of a class in either part there is nothing to learn, and
    every text gets the smoothed share of good rows."""
    kept_out = np.arange(len(texts)) % 5 == 0
    parts = [good[kept_out], good[~kept_out]]
    if any(min(p.sum(), (~p).sum()) < 2 for p in parts):
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(REPEATED_WORD + 1), 0.0, 0.0, float(np.log(share / (1 - share))))
    train = [texts[i] for i in np.flatnonzero(~kept_out)]
    weights, bias = fit_hinge(train, parts[1], log_count_ratios(train, parts[1]))
    model = Model(weights, bias, 1.0, 0.0)
    margins = np.array([model.margin(texts[i]) for i in np.flatnonzero(kept_out)])
    model.slope, model.shift = fit_sigmoid(margins, parts[0])
    return model


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _grams(texts: pa.Array) -> pa.Array:
    find = NGrams()
    return pa.array([find(t.as_py() or "") for t in texts], pa.list_(pa.int32()))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Model:
    """A model from ``labels`` (1 good, 0 bad) and the texts of ``docs``.

    Rows without an id, with another label or without a document are ignored.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(id_col, (F.col(label_col) == 1).alias("__good"))
              .orderBy(order, id_col, "__good").limit(MAX_TRAINING_ROWS))
    rows = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
            .select(order.alias("order"), F.col("__good").alias("good"),
                    _grams(F.col(text_col)).alias("grams"))).toArrow()
    rows = rows.take(pa.array(np.lexsort((rows["good"].to_numpy(), rows["order"].to_numpy()))))
    texts = [np.asarray(g.values) for g in rows["grams"]]
    return fit_model(texts, rows["good"].to_numpy().astype(bool))


def quality_score(text: Column, model: Model) -> Column:
    """The chance, from 0 to 1, that ``text`` is good; null counts as empty."""
    from pyspark.sql import SparkSession
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        find = NGrams()
        return pa.array([shared.value.probability(find(t.as_py() or "")) for t in texts], pa.float64())

    # Declared non-deterministic so that filters on the score don't score again.
    return score.asNondeterministic()(text)
