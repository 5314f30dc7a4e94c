"""The full import's classification against a brute-force classifier on
random small feeds full of collisions, copies and bad fields.

All rows are made up for the test.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedgate.plans.lead_import import LeadKeySets, classify_leads, outcome_rows

UTC = dt.timezone.utc
RECENT = dt.datetime(2026, 12, 1, tzinfo=UTC)
OLD = dt.datetime(2025, 1, 1, tzinfo=UTC)
FIELDS = ["leadNumber", "customerId", "primaryContactId", "leadName", "dealSize", "city", "state", "Country",
          "PartyUsageCode", "PartyRole", "productGroupId", "currCode", "BudgetAmount"]
TYPES = {"customerId": "long", "primaryContactId": "long", "productGroupId": "long", "dealSize": "int", "BudgetAmount": "int"}
LIMITS = {"int": 2 ** 31, "long": 2 ** 63}
PARTIES = [(1, "A", RECENT), (2, "A", RECENT), (3, "I", RECENT), (4, "A", OLD)]
GROUPS = [(10, "US"), (11, "FR"), (12, "US"), (12, "DE")]
EXISTING = [("L2", RECENT), ("L3", OLD), ("L2", OLD)]

ids = st.sampled_from(["1", "2", "3", "4", "5", "+1", "01", "x", "1.5", " 2", None, "99999999999999999999"])
nums = st.sampled_from(["1", "-1", "7", "2147483647", "2147483648", "x", None])
row = st.fixed_dictionaries({
    "leadNumber": st.sampled_from(["L1", "L2", "L3", "L4", " L1", "l1", None]),
    "customerId": ids, "primaryContactId": ids,
    "leadName": st.sampled_from(["a", "b", " ", None]),
    "dealSize": nums, "city": st.sampled_from(["c1", "c2", None]), "state": st.just("S"),
    "Country": st.sampled_from(["US", None]), "PartyUsageCode": st.sampled_from(["U", None, "u"]),
    "PartyRole": st.just("R"), "productGroupId": st.sampled_from(["10", "11", "12", "13", None, "bad"]),
    "currCode": st.sampled_from(["USD", None]), "BudgetAmount": nums,
})
feeds = st.lists(st.tuples(row, st.integers(1, 3)), min_size=1, max_size=25)


def typed(text, kind):
    if text is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None, False
    v = int(text)
    return (v, True) if -LIMITS[kind] <= v < LIMITS[kind] else (None, False)


def brute_force(rows):
    valid = {p for p, s, c in PARTIES if s == "A" and c > dt.datetime(2026, 9, 22, tzinfo=UTC)}
    us = {g for g, lang in GROUPS if lang == "US"}
    existing = {n for n, c in EXISTING if c > dt.datetime(2026, 9, 22, tzinfo=UTC)}
    out, cands = [], []
    for r in rows:
        t, ok = dict(r), True
        for f, k in TYPES.items():
            t[f], good = typed(r[f], k)
            ok = ok and good
        if not ok:
            o = "malformed"
        elif any(t[f] is None for f in ["leadNumber", "customerId", "primaryContactId", "leadName", "PartyUsageCode"]):
            o = "missing_required"
        elif t["productGroupId"] is None:
            o = "missing_product"
        elif t["customerId"] not in valid:
            o = "unknown_customer"
        elif t["primaryContactId"] not in valid:
            o = "unknown_contact"
        elif t["productGroupId"] not in us:
            o = "unknown_product"
        elif t["leadNumber"] in existing:
            o = "update"
        else:
            o = None
        if o is None:
            cands.append(t)
        else:
            out.append((r["feed_file"], r["line_no"], r["leadNumber"], o, None))
    def order(t):
        return tuple((t[f] is None, t[f] if t[f] is not None else 0) for f in FIELDS[1:]) + (t["feed_file"], t["line_no"])
    best = {}
    for t in cands:
        if t["leadNumber"] not in best or order(t) < order(best[t["leadNumber"]]):
            best[t["leadNumber"]] = t
    ids_ = {n: i + 1 for i, n in enumerate(sorted(best))}
    used = set()
    for t in cands:
        n = t["leadNumber"]
        if order(t) == order(best[n]) and n not in used:
            used.add(n)
            out.append((t["feed_file"], t["line_no"], n, "insert", ids_[n]))
        else:
            out.append((t["feed_file"], t["line_no"], n, "duplicate", None))
    return sorted(out, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_classification_matches_brute_force(spark, feed):
    rows = []
    for i, (r, copies) in enumerate(feed):
        base = dict(r, feed_file=f"f{i % 2}", line_no=i + 2)
        rows += [base] * copies
    cols = "feed_file string, line_no bigint, received_at timestamp, " + ", ".join(f"{f} string" for f in FIELDS)
    df = spark.createDataFrame([(r["feed_file"], r["line_no"], RECENT, *[r[f] for f in FIELDS]) for r in rows], cols)
    keys = LeadKeySets.from_tables(
        spark.createDataFrame(PARTIES, "party_id bigint, status string, creation_date timestamp"),
        spark.createDataFrame(GROUPS, "prod_group_id bigint, language string"),
        spark.createDataFrame(EXISTING, "lead_number string, creation_date timestamp"))
    got = sorted((tuple(r) for r in outcome_rows(classify_leads(df, keys, start_id=1)).collect()), key=repr)
    assert got == brute_force(rows)
