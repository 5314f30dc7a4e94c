import pytest
from pyspark.sql import functions as F

from feedgate.operators.lookup import find_hot_keys, flag_member, lookup_join
from feedgate.operators.numbering import number_rows
from feedgate.operators.report import first_rows_per_group, outcome_counts


def _feed(spark):
    rows = [(i, 7 if i % 3 else (i % 11), f"x{i}") for i in range(300)] + [(1000 + i, None, "n") for i in range(20)]
    return spark.createDataFrame(rows, "id bigint, k bigint, v string")


def test_hot_keys_are_bounded_and_found(spark, monkeypatch):
    from feedgate.operators import lookup

    monkeypatch.setattr(lookup, "EASY_ROWS_PER_TASK", 0)
    hot = find_hot_keys(_feed(spark), {"k": F.col("k")})
    assert hot["k"] == ["7"]


def test_lookup_with_hot_keys_equals_plain_join(spark):
    feed = _feed(spark)
    lookup = spark.createDataFrame([(7, "seven"), (3, "three"), (5, "five")], "key bigint, name string")
    salted = lookup_join(feed, F.col("k"), lookup, "key", hot=["7"])
    got = sorted((r.id, r.name) for r in salted.collect())
    plain = feed.join(lookup, feed.k == lookup.key, "left")
    want = sorted((r.id, r.name) for r in plain.collect())
    assert got == want and len(got) == feed.count()


def test_membership_ignores_repeats_and_nulls(spark):
    feed = _feed(spark)
    keys = spark.createDataFrame([(7,), (7,), (None,), (4,)], "key bigint")
    out = flag_member(feed, F.col("k"), keys, "hit", hot=["7"])
    assert out.count() == feed.count()
    assert out.filter(F.col("k").isNull() & F.col("hit")).count() == 0
    assert out.filter(F.col("hit")).count() == feed.filter(F.col("k").isin(7, 4)).count()


def test_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("x"), F.lit(1).alias("w")).repartition(5)
    out = number_rows(df, [F.col("x").asc()], "seq", start=10)
    got = sorted((r.x, r.seq) for r in out.collect())
    assert got == [(i, i + 10) for i in range(500)]


def test_numbering_with_weights_leaves_room_for_copies(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", 1)], "k string, w int")
    out = {r.k: r.seq for r in number_rows(df, [F.col("k").asc()], "seq", weight="w").collect()}
    assert out == {"a": 1, "b": 4, "c": 6}


def test_numbering_does_not_depend_on_input_partitioning(spark):
    base = spark.range(0, 200).select(F.concat(F.lit("L"), (F.col("id") * 37 % 200).cast("string")).alias("k"))
    a = {r.k: r.seq for r in number_rows(base.repartition(1), [F.col("k").asc()], "seq").collect()}
    b = {r.k: r.seq for r in number_rows(base.repartition(7), [F.col("k").asc()], "seq").collect()}
    assert a == b


def test_outcome_counts_lists_every_outcome(spark):
    df = spark.createDataFrame([("a",), ("a",), ("c",)], "outcome string")
    got = {r.outcome: r.n for r in outcome_counts(df, ["a", "b", "c"]).collect()}
    assert got == {"a": 2, "b": 0, "c": 1}


def test_first_rows_per_group_against_brute_force(spark):
    rows = [("g1" if i % 4 else "g2", f"f{i % 5}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, f string, l bigint")
    got = sorted((r.g, r.rank, r.f, r.l) for r in first_rows_per_group(df, "g", [F.col("f"), F.col("l")], 5).collect())
    want = []
    for g in ("g1", "g2"):
        sel = sorted([(f, l) for gg, f, l in rows if gg == g])[:5]
        want += [(g, i + 1, f, l) for i, (f, l) in enumerate(sel)]
    assert got == sorted(want)


def test_explode_copies_spreads_huge_groups(spark):
    from feedgate.operators.partitioning import explode_copies

    df = spark.createDataFrame([("a", 7), ("b", 1), ("c", 3)], "k string, copies bigint")
    for chunk in (2, 100):
        got = sorted((r["k"], r["__copy"]) for r in explode_copies(df, "copies", chunk=chunk).collect())
        want = sorted([("a", i) for i in range(1, 8)] + [("b", 1)] + [("c", i) for i in range(1, 4)])
        assert got == want


def test_hot_and_null_keys_spread_over_tasks(spark):
    """One key with half of the rows and nulls with a third do not gather in one task."""
    from feedgate.operators.attach import attach

    rows = spark.range(0, 6000).select("id", F.when(F.col("id") % 6 < 3, 7).when(F.col("id") % 6 == 3, F.col("id")).alias("k"))
    lookup = spark.range(0, 6000).select(F.col("id").alias("k"), F.concat(F.lit("v"), "id").alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = attach(rows, "k", lookup, limit=0)
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert out.where("v is null").count() == 2000 and out.where("v = 'v7'").count() >= 3000
    assert len(sizes) == 8 and max(sizes) < 2 * 6000 / 8


@pytest.mark.parametrize("limit", [0, 32 << 20])
def test_components_of_a_star_and_a_chain(spark, monkeypatch, limit):
    """One node with 3,000 neighbours, a chain of 40 nodes, and a node linked to itself; lookups joined by shuffles or broadcast."""
    from feedgate.operators import attach, components

    monkeypatch.setattr(components, "attach", lambda df, key, lookup: attach.attach(df, key, lookup, limit))
    links = [(5000, i) for i in range(1000, 4000)] + [(i + 1, i) for i in range(10, 50)] + [(7, 7), (8, None)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1000 for i in [*range(1000, 4000), 5000]} | {i: 10 for i in range(10, 51)}
