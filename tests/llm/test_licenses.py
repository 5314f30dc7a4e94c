import plain

from feedgate.llm.licenses import PHRASES, TEMPLATES, find_licenses


def containment(text, template, span):
    """The best share of the template's words in any stretch that the scan looks at."""
    words, own = plain.LETTERS.findall(plain.lower(text)), set(plain.LETTERS.findall(plain.lower(template)))
    return max((len(own & set(words[i : i + 2 * span])) / len(own) for i in range(0, max(len(words), 1), span)), default=0)


def test_phrases_and_templates_match_a_plain_scan(spark, docs, texts):
    got = {r["doc_id"]: r for r in find_licenses(docs).collect()}
    span = 2 * max(len(t.split()) for t in TEMPLATES.values())
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, places, labels = plain.phrases(text, PHRASES)
        shares = {k: containment(text, t, span) for k, t in TEMPLATES.items()}
        assert (got[i]["n_words"], got[i]["places"], got[i]["phrase_labels"]) == (n, places, labels)
        assert got[i]["template_labels"] == sorted(k for k, s in shares.items() if s >= 0.9)


def test_notice_deep_in_a_long_text(spark):
    notice = TEMPLATES["mit"].replace("free of charge", "free of any charge")
    rows = [(0, "filler words " * 5000 + notice + " more words" * 5000), (1, "filler words " * 9000)]
    got = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0]["template_labels"] == ["mit"] and got[0]["score"] >= 0.9
    assert got[1]["template_labels"] == [] and got[1]["score"] == 0


def test_no_documents(no_docs):
    assert find_licenses(no_docs).count() == 0


def test_relatives_of_a_license_are_told_apart(spark):
    notices = {
        "Text of 2019. This work is licensed under a Creative Commons Attribution 4.0 International License. See section 3.": ["cc-by-4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": [],
        "This work is licensed under the GNU General Public License, version 2. It has 3 parts.": ["gpl-2.0"],
        "This work is licensed under the GNU General Public License, version 3. It has 2 parts.": ["gpl-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2.0"],
    }
    got = find_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["template_labels"] for r in got} == dict(enumerate(notices.values()))
