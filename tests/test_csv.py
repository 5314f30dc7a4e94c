"""CSV feeds: parsing by position and strict typing of raw lines."""

from pyspark.sql import functions as F

from feedgate.functions.typing import LEAD_FEED, MALFORMED, type_feed
from feedgate.sources.csv import csv_inferred_scan, csv_text_scan, line_count

# Made-up import file with a CRLF line, a blank line, a short and a long row.
HEADER = "lead,cust,contact,name,deal,city,state,country,usage,role,prod,curr,budget"
LINES = [
    HEADER,
    "L1,+1,2,n,5,c,s,US,U,R,3,USD,7",
    "L2,1,2,n,12.5,c,s,US,U,R,3,USD,7",
    "L3,1,2,n,5,c,s,US,U,R,3,USD",
    "",
    "L4,1,2,n,5,c,s,US,U,R,3,USD,7,extra",
    "L5,1,2, ,,c,s,US,U,R,3,USD,3000000000\r",
]


def test_csv_rows_are_typed_by_position(spark, tmp_path):
    path = tmp_path / "lead_import_20260101_000001.csv"
    path.write_text("\n".join(LINES) + "\n")
    text = csv_text_scan(spark, str(path), LEAD_FEED)
    rows = {r.leadNumber: r for r in type_feed(text, LEAD_FEED).collect()}
    assert set(rows) == {"L1", "L2", "L3", "L4", "L5"}
    assert not rows["L1"][MALFORMED] and rows["L1"].customerId == 1
    assert rows["L2"][MALFORMED] and rows["L3"][MALFORMED] and rows["L4"][MALFORMED]
    assert rows["L5"][MALFORMED] and rows["L5"].leadName == " "
    assert line_count(spark, str(path)).first().n_lines == len(LINES)
    assert {n: r.line_no for n, r in rows.items()} == {"L1": 2, "L2": 3, "L3": 4, "L4": 6, "L5": 7}


def test_types_suit_all_files(spark, tmp_path):
    """Made-up key files that disagree: the second has a larger number, a decimal and a word."""
    (tmp_path / "a.csv").write_text("id,big,part,word,none\n1,5,2,3,\n-2,,3,4,\n")
    (tmp_path / "b.csv").write_text("id,big,part,word,none\n+3,3000000000,2.5,x,\n")
    got = csv_inferred_scan(spark, str(tmp_path))
    assert got.dtypes == [("id", "int"), ("big", "bigint"), ("part", "double"), ("word", "string"), ("none", "string")]
    assert sorted(r.id for r in got.collect()) == [-2, 1, 3]


def test_import_from_csv_files_matches_the_table_path(spark, data_dir, tmp_path):
    """Write the smallest lead feed out as headered CSV, read it back with the
    CSV scan and import it: outcome counts equal those of the table rows once
    empty values are null, as an empty CSV field always is."""
    import os

    from feedgate.plans.lead_import import LEAD_OUTCOMES, LeadKeySets, classify_leads, lead_report
    from feedgate.sources.csv import csv_text_scan

    base = os.path.join(data_dir, "sf0.001")
    read = lambda n: spark.read.parquet(f"{base}/{n}.parquet")
    feed = read("lead_feed")
    csv_dir = str(tmp_path / "csv")
    (feed.select(*LEAD_FEED.names).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("quoteAll", True).csv(csv_dir))
    text = csv_text_scan(spark, csv_dir, LEAD_FEED)
    assert text.count() == feed.count()
    keys = LeadKeySets.from_tables(read("parties"), read("product_groups"), read("existing_leads"))
    from_csv = {r.outcome: r.n for r in lead_report(classify_leads(text, keys)).collect()}
    empty_as_null = feed.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in LEAD_FEED.names else F.col(c)
                                  for c in feed.columns])
    from_table = {r.outcome: r.n for r in lead_report(classify_leads(empty_as_null, keys)).collect()}
    assert set(from_csv) == set(LEAD_OUTCOMES) and from_csv == from_table
