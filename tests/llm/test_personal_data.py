import plain

from feedgate.llm.personal_data import KINDS, find_personal_data


def found(frame):
    return {r["doc_id"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"]] for r in frame.collect()}


def test_base_kinds_match_plain_patterns(spark, docs, texts):
    always = tuple(k for k in KINDS if k.always)
    assert found(find_personal_data(docs, always)) == {i: plain.personal(t) for i, t in enumerate(texts)}
    both = found(find_personal_data(docs))
    for i, t in enumerate(texts):
        assert [s for s in both[i] if s.split(":")[0] in {k.name for k in always}] == plain.personal(t)


def test_checksums_and_context_decide(spark):
    # Account and telephone numbers made up for the test; the first account number is the published example.
    rows = [(0, "🎉 pay to GB82 WEST 1234 5698 7654 32 now"), (1, "pay to GB82 WEST 1234 5698 7654 33 now"), (2, "phone: 415-555-0100"), (3, "order 415-555-0100")]
    got = found(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {0: ["iban:9:36"], 1: [], 2: ["national_phone:7:19"], 3: []}


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers, with words made up for the test.
    german, norwegian = "DE89 3704 0044 0532 0130 00", "NO9386011117947"
    after = ["", " BIC COBADEFF", " Bitte", " 12 EUR", ", Danke", f" {norwegian}"]
    rows = [(i, german + a) for i, a in enumerate(after)] + [(9, german + "1")]
    got = found(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tuple(k for k in KINDS if k.name == "iban")))
    assert got == {i: ["iban:0:27"] for i in range(5)} | {5: ["iban:0:27", "iban:28:43"], 9: []}


def test_long_runs_are_read_once(spark):
    rows = [(0, "a" * 300_000), (1, "1" * 300_000), (2, "1.1." * 20_000), (3, "1 2-" * 50_000)]
    got = found(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: len(s) for i, s in got.items()} == {0: 0, 1: 0, 2: 10_000, 3: 0}


def test_no_documents(no_docs):
    assert find_personal_data(no_docs).count() == 0
