"""Text rules and time rendering on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from feedweave.functions.text import normalize_action, title_words


def test_normalize_action_cases(spark):
    # Made-up action texts: Unicode spaces around, case, null, empty, inner space.
    rows = [("\t LIKE\n",), (" comment ",), (" COMMENT ",), (None,), ("",), ("   ",),
            ("poke",), ("save it",), ("Ç",)]
    df = spark.createDataFrame(rows, "action string")
    got = [r.n for r in df.select(normalize_action("action").alias("n")).collect()]
    assert got == ["like", "comment", "comment", "none", "", "", "poke", "save it", "ç"]
    twice = df.select(normalize_action(normalize_action("action")).alias("n"))
    assert [r.n for r in twice.collect()] == got


def test_title_words(spark):
    # Made-up titles: accents, tabs, punctuation inside words, repeats.
    rows = [("Old BLUE rod gear",), ("  Café  naïve\tover-the-top ",), ("a bb ccc",), ("",),
            ("Gear gear GEAR",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.w for r in df.select(title_words("t").alias("w")).collect()]
    assert got == [["blue", "gear"], ["café", "naïve", "over-the-top"], [], [], ["gear", "gear", "gear"]]
