from feedgate.llm.line_dedup import drop_boilerplate


def test_only_lines_on_many_different_pages_of_a_host_go(spark):
    own = [("a", f"menu\n\nstory {i} of a\nfooter") for i in range(10)]
    copies = [("a", "copied page\nwith its lines")] * 40
    other = [("b", f"menu\nstory {i} of b") for i in range(4)] + [(None, "menu"), ("c", None), ("c", "")]
    rows = [(i, h, t, "x") for i, (h, t) in enumerate(own + copies + other)]
    pages = spark.createDataFrame(rows, "id long, host string, text string, line string")
    got = {r["id"]: r for r in drop_boilerplate(pages, "host", max_ratio=0.5, min_pages=5).collect()}
    assert len(got) == len(rows)
    for i, host, text, _ in rows:
        want = f"\nstory {i} of a" if host == "a" and i < 10 else text
        assert got[i]["text"] == want and got[i]["line"] == "x"
        assert got[i]["n_dropped"] == (2 if i < 10 else 0)
        assert got[i]["n_lines"] == sum(bool(x.strip()) for x in (text or "").split("\n"))


def test_shares_are_those_of_the_host(spark):
    pages = spark.createDataFrame([(f"h{i % 2}", f"line {i % 2 and 7}\npage {i}") for i in range(40)], "host string, text string")
    got = drop_boilerplate(pages, "host", max_ratio=0.9, min_pages=3).collect()
    assert {r["text"].split(" ")[0] for r in got} == {"page"}


def test_no_pages(no_docs):
    assert drop_boilerplate(no_docs, "source").count() == 0


def test_columns_named_like_the_counts(spark):
    pages = spark.createDataFrame([("a", f"menu\npage {i}", 7, 8) for i in range(20)], "host string, text string, N_lines int, n_dropped int")
    got = drop_boilerplate(pages, "host")
    assert got.columns == ["host", "text", "n_lines", "n_dropped"] and {tuple(r)[2:] for r in got.collect()} == {(2, 1)}
    plain = drop_boilerplate(pages, "host", counts=False)
    assert plain.columns == pages.columns and {tuple(r)[2:] for r in plain.collect()} == {(7, 8)}
