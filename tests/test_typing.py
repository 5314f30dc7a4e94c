from pyspark.sql import functions as F

from feedgate.functions.typing import LEAD_FEED, MALFORMED, parse_integer, type_feed


def test_strict_integer_text(spark):
    cases = [("+7", 7, 7), ("007", 7, 7), (" 7", None, None), ("7 ", None, None), ("1,000", None, None),
             ("3000000000", None, 3000000000), ("-2147483648", -2147483648, -2147483648), ("12.5", None, None),
             ("7\n", None, None), ("", None, None), (None, None, None), ("９", None, None),
             ("99999999999999999999", None, None), ("-0", 0, 0)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(parse_integer("s", "int").alias("i"), parse_integer("s", "long").alias("l")).collect()
    assert [(r.i, r.l) for r in got] == [(c[1], c[2]) for c in cases]


def test_malformed_flag_and_raw_text(spark):
    cols = ["feed_file", "line_no"] + LEAD_FEED.names
    good = ["f", 2, "L1", "+1", "002", "n", "5", "c", "s", "US", "U", "R", "3", "USD", "-4"]
    bad = ["f", 3, "L2", "1", "2", "n", "5", "c", "s", "US", "U", "R", "3", "USD", "3000000000"]
    empty = ["f", 4, None, None, None, None, None, None, None, None, None, None, None, None, None]
    df = spark.createDataFrame([good, bad, empty], ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    rows = {r.line_no: r for r in type_feed(df, LEAD_FEED).collect()}
    assert not rows[2][MALFORMED] and rows[2].customerId == 1 and rows[2].primaryContactId == 2
    assert rows[2].BudgetAmount == -4 and rows[2].raw_customerId == "+1"
    assert rows[3][MALFORMED] and rows[3].raw_BudgetAmount == "3000000000"
    assert not rows[4][MALFORMED]
