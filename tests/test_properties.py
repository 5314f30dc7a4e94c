"""Property tests against brute force: parallel numbering, and the simple
lead import's rules and numbering. All rows are made up for the test."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgate.operators.numbering import number_rows
from feedgate.plans.simple_import import classify_simple, number_loaded, simple_lead_rows

UTC = dt.timezone.utc
SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.text("abc", max_size=3), st.integers(1, 4)), min_size=0, max_size=40),
       st.integers(1, 6))
def test_number_rows_matches_a_sorted_scan(spark, rows, parts):
    rows = [(f"{k}#{i}", w) for i, (k, w) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, w int").repartition(parts)
    got = {r.k: r.n for r in number_rows(df, [F.col("k").asc()], "n", start=5, weight="w").collect()}
    want, nxt = {}, 5
    for k, w in sorted(rows):
        want[k] = nxt
        nxt += w
    assert got == want


FIELDS = ["leadNumber", "customerId", "primaryContactId", "leadName", "dealSize", "city", "state", "Country"]
row = st.fixed_dictionaries({
    "leadNumber": st.sampled_from(["L1", "L2", " L1", None]),
    "customerId": st.sampled_from(["1", "2", "3", "+1", "x", None]),
    "primaryContactId": st.sampled_from(["5", "6", "1.5", None]),
    "leadName": st.sampled_from(["a", "b", None]),
    "dealSize": st.sampled_from(["1", "-1", "3000000000", None]),
    "city": st.sampled_from(["c", None]), "state": st.just("s"), "Country": st.sampled_from(["US", "CA"]),
})


def typed(text, limit):
    if text is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None, False
    v = int(text)
    return (v, True) if -limit <= v < limit else (None, False)


@settings(**SETTINGS)
@given(st.lists(st.tuples(row, st.integers(1, 3)), min_size=1, max_size=20))
def test_simple_import_matches_brute_force(spark, feed):
    rows = []
    for i, (r, copies) in enumerate(feed):
        rows += [dict(r, feed_file="f", line_no=i + 2)] * copies
    cols = "feed_file string, line_no bigint, received_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS)
    recv = dt.datetime(2026, 12, 1, tzinfo=UTC)
    df = spark.createDataFrame([(r["feed_file"], r["line_no"], recv, *[r[f] for f in FIELDS]) for r in rows], cols)
    parties = spark.createDataFrame([(1, "A", recv), (2, "I", recv), (3, "A", dt.datetime(2025, 1, 1, tzinfo=UTC))],
                                    "party_id bigint, status string, creation_date timestamp")
    got = sorted((tuple(r) for r in simple_lead_rows(number_loaded(classify_simple(df, parties)))
                  .select("LEAD_NUMBER", "CUSTOMER_ID", "PRIMARY_CONTACT_ID", "LEAD_NAME", "DEAL_SIZE", "city",
                          "state", "LEAD_ID").collect()), key=repr)
    loaded = []
    for r in rows:
        c, ok1 = typed(r["customerId"], 2 ** 63)
        p, ok2 = typed(r["primaryContactId"], 2 ** 63)
        d, ok3 = typed(r["dealSize"], 2 ** 31)
        if not (ok1 and ok2 and ok3) or r["leadNumber"] is None or c != 1:
            continue
        loaded.append((r["leadNumber"], c, p, r["leadName"], d, r["city"], r["state"], r["Country"]))
    key = lambda t: tuple((v is None, v if v is not None else 0) for v in t)
    want = sorted(((*t[:7], i + 1) for i, t in enumerate(sorted(loaded, key=key))), key=repr)
    assert got == want


ACC = ["PartyNumber", "OrganizationName", "YearEstablished", "YearIncorporated", "StockSymbol", "CEOName",
       "ControlYear", "DUNSNumber", "DomesticUltimateDUNSNumber", "GlobalUltimateDUNSNumber"]
INTS = {"YearEstablished", "YearIncorporated", "ControlYear", "DUNSNumber", "DomesticUltimateDUNSNumber",
        "GlobalUltimateDUNSNumber"}
acc_row = st.fixed_dictionaries({
    "PartyNumber": st.sampled_from(["PTY1", " PTY1", "pty1", None]),
    "OrganizationName": st.sampled_from(["Org", None]),
    "YearEstablished": st.sampled_from(["1999", "2001", "19xx", "MCMXC", "2000.5", None]),
    "YearIncorporated": st.sampled_from(["2000", None]),
    "StockSymbol": st.sampled_from(["AB", None]), "CEOName": st.sampled_from(["N", None]),
    "ControlYear": st.sampled_from(["2020", "+2020", None]),
    "DUNSNumber": st.sampled_from(["123456789", "3000000000", "12-345", None]),
    "DomesticUltimateDUNSNumber": st.sampled_from(["1", None]),
    "GlobalUltimateDUNSNumber": st.sampled_from(["2", "x", None]),
})
