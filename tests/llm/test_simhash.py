import random

import numpy as np
import plain
from pyspark.sql import functions as F

from feedgate.operators.components import connected_components
from feedgate.llm.simhash import fingerprint_links, near_duplicates, spanning_links


def test_groups_match_all_pairs(docs, texts):
    marks = {i: plain.simhash(t) for i, t in enumerate(texts)}
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()}
    want = plain.groups(marks)
    assert got == {i: (m, want[i]) for i, m in marks.items()}


def test_links_connect_whatever_is_three_bits_apart(spark):
    rng = random.Random(3)
    marks = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(300):
        m = rng.choice(marks)
        marks.append(m ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5]))))
    signed = [int(np.uint64(m).astype(np.int64)) for m in marks]
    frame = spark.createDataFrame([(i, m) for i, m in enumerate(signed)], "doc_id long, fingerprint long")
    first = frame.groupBy("fingerprint").agg(F.min("doc_id"))
    roots = {r["node"]: r["root"] for r in connected_components(fingerprint_links(first)).collect()}
    want = plain.groups(dict(enumerate(marks)))
    same = {}
    for i, m in enumerate(signed):
        assert same.setdefault(roots.get(m, m), want[i]) == want[i]
    assert len(same) == len(set(want.values()))


def test_spanning_links_are_fewer_than_their_members():
    marks = np.arange(8, dtype=np.uint64)
    assert len(list(spanning_links(marks, 3))) == 7


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).collect() == []


def test_long_chain_has_one_root(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(201), 0)
