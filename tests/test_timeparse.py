import datetime as dt

from feedgate.functions.timeparse import parse_db_timestamp


def test_db_timestamp_text(spark):
    cases = [
        ("03-JUL-26 10.15.00.000000000 AM", dt.datetime(2026, 7, 3, 10, 15)),
        ("03-jul-26 12.15.00.000000000 AM", dt.datetime(2026, 7, 3, 0, 15)),
        ("03-Jul-26 12.15.00.000000000 PM", dt.datetime(2026, 7, 3, 12, 15)),
        ("31-DEC-26 11.59.59.123456789 PM", dt.datetime(2026, 12, 31, 23, 59, 59, 123456)),
        ("01-JAN-06 12.00.00.000000000 AM", dt.datetime(2006, 1, 1, 0, 0)),
        ("31-FEB-26 10.15.00.000000000 AM", None),
        ("03-JUL-26 13.15.00.000000000 PM", None),
        ("03-XYZ-26 10.15.00.000000000 AM", None),
        ("2026-07-03 10:15:00", None),
        ("03-JUL-26 10.15.00.000 AM", None),
        (" 03-JUL-26 10.15.00.000000000 AM", None),
        ("03-JUL-26 10.15.00.000000000 AM\n", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r.ts for r in df.select(parse_db_timestamp("t").alias("ts")).collect()]
    assert got == [c[1] for c in cases]
