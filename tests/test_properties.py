"""Randomised checks of the text rules against plain-Python renderings."""

import random

import pytest
from pyspark.sql import functions as F

from feedweave.functions.text import normalize_action, title_words
from feedweave.operators.activity import sliding_action_counts
from feedweave.operators.ingest import parse_event_payloads

# Unicode white space (the White_Space property): what trimming removes.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
LETTERS = "abcXYZÇéÅß İ-_.0"


def python_normalize(s):
    return "none" if s is None else s.strip(WHITE_SPACE).lower()


def random_texts(n, seed):
    # Made-up action texts mixing letters and every kind of white space.
    rng = random.Random(seed)
    pool = LETTERS + WHITE_SPACE
    out = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 8))) for _ in range(n)]
    return out + [None, "", WHITE_SPACE]


def test_normalize_matches_python_rule(spark):
    texts = random_texts(400, 7)
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = [r.n for r in df.select(normalize_action("a").alias("n")).collect()]
    want = [python_normalize(t) for t in texts]
    assert got == want
    twice = [r.n for r in df.select(normalize_action(normalize_action("a")).alias("n")).collect()]
    assert twice == got


def test_title_words_match_python_rule(spark):
    texts = [t for t in random_texts(300, 11) if t is not None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(title_words("t").alias("w")).collect()]
    ws = set(WHITE_SPACE)
    def split(t):
        words, cur = [], ""
        for ch in t:
            if ch in ws:
                words.append(cur)
                cur = ""
            else:
                cur += ch
        return words + [cur]
    want = [[w.lower() for w in split(t) if len(w) > 3] for t in texts]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_counts_equal_batch_on_other_folders(spark, folder):
    import os
    from feedweave.plans import stream_jobs
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    streamed = stream_jobs.stream_action_counts(spark, path)
    batch = sliding_action_counts(parse_event_payloads(spark.read.parquet(f"{path}/topic_messages.parquet")))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    records = spark.read.parquet(f"{path}/topic_messages.parquet").count()
    assert streamed.agg(F.sum("count")).first()[0] == 2 * records
