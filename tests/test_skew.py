"""Hot-key splitting gives exactly the plain join's rows."""

from pyspark.sql import functions as F

from feedweave.operators.skew import hot_keys, row_salt, split_hot_join


def _skewed(spark):
    # Made-up rows: key 17 holds a third of the big side; some keys are null.
    big = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(17)).when(F.col("id") % 101 == 1, F.lit(None))
         .otherwise(F.col("id") % 500).cast("bigint").alias("k"), F.col("id").alias("v"))
    small = spark.createDataFrame([(17, "hot"), (1, "a"), (2, "b"), (2, "b2"), (None, "n")],
                                  "k bigint, label string")
    return big, small


def test_hot_keys_found(spark):
    big, _ = _skewed(spark)
    assert hot_keys(big, "k", min_share=0.05, fraction=0.2) == [17]


def test_split_join_equals_plain_join(spark):
    big, small = _skewed(spark)
    for how in ["inner", "left", "left_semi", "left_anti"]:
        plain = big.join(small, "k", how)
        split = split_hot_join(big, small, "k", how, [17])
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0, how


def test_rows_keep_their_salt_in_another_order(spark):
    big, _ = _skewed(spark)
    salts = [{tuple(r) for r in df.withColumn("salt", row_salt(df, 16)).collect()}
             for df in (big, big.repartition(5).orderBy(F.desc("v")))]
    assert salts[0] == salts[1] and len({r[2] for r in salts[0]}) == 16
