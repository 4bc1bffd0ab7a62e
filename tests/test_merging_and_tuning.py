"""Merged accounts, popular posts and tuned settings on small hand-made rows."""

from pyspark.sql import functions as F

from feedweave.operators import merging, popular


def test_a_long_chain_is_one_member(spark):
    # Made-up accounts: ids 40..1 chained by shared names, a nameless and an id-less end, and strangers.
    rows = [(f"a{i}", i, f"n{i}") for i in range(1, 41)] + [(f"b{i}", i + 1, f"n{i}") for i in range(1, 40)]
    rows += [("c", None, "n40"), ("d", 7, None), ("e", None, "ghost"), ("f", None, "ghost"), ("g", None, None),
             ("h", None, None), ("i", 90, ""), ("j", 91, ""), ("k", 92, "N1"), ("l", 93, "n1 ")]
    accounts = spark.createDataFrame(rows, "account_id string, user_id long, username string").repartition(5)
    survivors = merging.surviving_ids(accounts)
    got = {r.account_id: (r.member_id, r.documents) for r in merging.merge_duplicate_accounts(accounts, survivors).collect()}
    assert len(got) == len(rows)
    assert {got[r[0]] for r in rows[:81]} == {(1, 81)}
    assert got["e"] == got["f"] == (None, 2) and got["g"] == got["h"] == (None, 1)
    assert got["i"] == got["j"] == (90, 2) and got["k"] == (92, 1) and got["l"] == (93, 1)
    log = spark.createDataFrame([(40, "x"), (40, "x"), (91, "y"), (None, "z"), (5000, "w")], "user_id long, member_id string")
    moved = sorted(map(tuple, merging.move_to_survivors(log, survivors.select("user_id", "member_id")).collect()), key=str)
    assert moved == sorted([(1, "x"), (1, "x"), (90, "y"), (None, "z"), (5000, "w")], key=str)


def test_accounts_without_shared_names(spark):
    accounts = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "account_id string, user_id long, username string")
    for table in (accounts, accounts.limit(0)):
        survivors = merging.surviving_ids(table)
        assert survivors.count() == 0 and merging.merge_duplicate_accounts(table, survivors).count() == table.count()


def test_popular_posts_of_interests_come_first(spark):
    # Ten views tie with one like; post 3 is the least popular but the only one on the member's topic.
    ratings = spark.createDataFrame([(1, 0.1)] * 10 + [(2, 1.0), (3, 0.0), (4, 2.0)], "post_id long, rating double")
    tags = spark.createDataFrame([(3, ["jazz", None]), (4, ["Jazz"]), (1, [None])], "post_id long, tags array<string>")
    members = spark.createDataFrame([(1, ["jazz", None]), (2, []), (3, [None])], "user_id long, tags array<string>")
    got = {}
    for r in popular.popular_feed(members, ratings, tags, 3).orderBy("user_id", "slot").collect():
        got.setdefault(r.user_id, []).append((r.slot, r.post_id, r.popularity, r.tag_match))
    plain = [(0, 4, 2.0, False), (1, 1, 1.0, False), (2, 2, 1.0, False)]
    assert got == {1: [(0, 3, 0.0, True), (1, 4, 2.0, False), (2, 1, 1.0, False)], 2: plain, 3: plain}
    assert popular.popular_feed(members, ratings.limit(0), tags).count() == 0
