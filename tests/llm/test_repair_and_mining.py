"""Conversation repair, hard negatives and repeated passages against plain
computations.  All turns, texts and vectors are made up for the tests."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from feedweave.llm import conversation_repair, hard_negatives, repeated_passages


def cheapest_by_trial(turns):
    """Least (cost, audit) over every combination of edits, with up to two inserted turns at each place."""
    best = None
    spots = len(turns) + 1
    for edits in product("KDRS", repeat=len(turns)):
        for inserts in product(("", "u", "a", "ua", "au"), repeat=spots):
            cost, audit, roles = 0, "", ""
            for i in range(spots):
                cost += 5 * len(inserts[i])
                audit += "I" * len(inserts[i])
                roles += inserts[i]
                if i == len(turns):
                    break
                role, _, fault = turns[i]
                if edits[i] == "D":
                    cost, audit = cost + 2, audit + "D"
                    continue
                if fault in ("blank", "duplicate"):
                    cost = 10 ** 6
                cost += 5 * (fault == "truncated") + (edits[i] != "K")
                audit += "K" if edits[i] == "K" else "R"
                roles += {"K": role[:1], "R": "u", "S": "a"}[edits[i]]
            rest = roles[1:] if roles[:1] == "s" else roles
            if roles and (not rest or rest != "ua" * (len(rest) // 2)):
                continue
            best = min(best or (cost, audit), (cost, audit))
    return best


def test_repair_equals_trying_every_edit():
    rng = np.random.default_rng(5)
    for _ in range(60):
        turns = [(str(rng.choice(["system", "user", "assistant", "other"])), "x",
                  rng.choice([None, None, None, "truncated", "blank"])) for _ in range(int(rng.integers(0, 4)))]
        found = conversation_repair.repair(turns)
        assert (found.cost, found.audit) == cheapest_by_trial(turns), turns


def test_conversation_reports(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (2, 0, "user", "Hi."), (2, 0, "user", "Hi."),
            (2, 4, "assistant", "cut of"), (3, None, None, None), (None, 1, "system", "Be kind."), (4, 2, "user", " \n")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    assert got[1][1:8] == (0, 0, 0, 0, 0, 0, "KK") and [t.text for t in got[1].repaired] == ["Hi.", "Yes."]
    assert got[2][1:8] == (3, 0, 1, 1, 1, 6, "DDD") and got[2].repaired == []
    assert got[3][1:8] == (0, 1, 0, 0, 0, 2, "D") and got[4].blank == 1
    assert got[None].audit == "D"
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation():
    turns = [(("user", "assistant")[i % 2], f"{i}.", None) for i in range(20_000)]
    assert conversation_repair.repair(turns).audit == "K" * 20_000


def mined_by_hand(rows, n_positive, n_negative):
    rows = [(i, v, label) for i, v, label in rows if label is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    whole = {i: (np.floor(np.array(v) * 256).astype(int), label) for i, v, label in rows}
    for anchor in (i for i in whole if i % 10 == 0):
        v, label = whole[anchor]
        order = sorted((-int(v @ w), i, other) for i, (w, other) in whole.items() if i != anchor)
        for p, positive, _ in [x for x in order if x[2] == label][:n_positive]:
            fitting = [(s, i) for s, i, other in order if other != label and -30 * p <= -100 * s <= -90 * p]
            for rank, (s, i) in enumerate(fitting[:n_negative], 1):
                yield anchor, positive, rank, i, -p, -s


@pytest.mark.parametrize("at_once", [8192, 7])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(6)
    # Few different components, so that many scores tie.
    rows = [(i, rng.integers(-2, 4, 3).astype(float).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(1000, None, 1), (1010, [1.0, None, 2.0], 1), (1020, [1.0, float("nan"), 0.0], 0), (1030, [1.0, 1.0, 1.0], None)]
    items = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, score int").repartition(5)
    got = hard_negatives.mine_negatives(items, hard_negatives.F.col("id") % 10 == 0, 3, 4)
    assert Counter(map(tuple, got.collect())) == Counter(mined_by_hand(rows, 3, 4))


def test_hard_negatives_of_odd_tables(spark):
    is_anchor = hard_negatives.F.col("id") % 10 == 0
    items = spark.createDataFrame([(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0, 5.0], 1), (2, [0.5], 2), (2, [0.5], 2)],
                                  "vec_id long, embedding array<double>, label int")
    assert [tuple(r) for r in hard_negatives.mine_negatives(items, is_anchor).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_negatives(items.limit(0), is_anchor).count() == 0


def test_repeated_passages_equal_counting_every_string(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SEGMENT", 200)
    rng, length = np.random.default_rng(7), 40
    blocks = ["".join(rng.choice(list("abc é"), int(rng.integers(5, 60)))) for _ in range(60)]
    fresh = lambda: "".join(map(chr, rng.integers(97, 123, int(rng.integers(0, 70)))))
    texts = ["".join(blocks[i] + fresh() for i in rng.integers(0, 60, int(rng.integers(0, 12)))) for _ in range(200)]
    texts += [None, "", "a" * 900, "ab" * 300, texts[5], texts[5] + "!", "short", "short"]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int") \
        .repartition(4).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    for broadcast in (10 ** 6, 0):
        monkeypatch.setattr(repeated_passages, "MAX_BROADCAST_CELLS", broadcast)
        got = {r.doc_id: r for r in repeated_passages.remove_repeated(docs, length).collect()}
        assert len(got) == len(texts) and got[0].row == 1
        for i, b in enumerate(raw):
            gone = np.zeros(len(b) + 1, bool)
            for j in range(len(b) - length + 1):
                gone[j + 1:j + length + 1] |= counts[b[j:j + length]] > 1
            assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone[1:]) if not g)
            assert (got[i].n_removed, got[i].n_spans) == (gone.sum(), (np.diff(gone.astype(int)) == 1).sum())
    assert repeated_passages.remove_repeated(docs.limit(0), length).count() == 0
