import pytest

#: Texts made up for the tests: odd, empty, repeated, very long and ordinary ones.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "the cat sat on the mat and looked at the dog that slept by the door of the old house",
    "the cat sat on the mat and looked at the dog that slept by the door of the old house",
    "The Cat sat on the mat and looked at the dog that slept by the door of the old barn",
    "À LA CARTE É naïve ÉCOLE straße 日本語 テキスト 🎉 emoji space wide\x1cfile",
    "line one\nline two\nline one\n\n \nline two\r\nline one",
    "a b c d e f g h i a b c d e f g h j a b c d e f g h",
    "x " * 3000,
    "z" * 20000,
    "word" * 3 + " " + "1 " * 400,
    "This work is CC-BY, all rights reserved. General  Public\nLicense; cc by cc by",
    "Licensed under the Apache License, Version 2.0.",
    "mail a.b+c@d.example.com_x@y.org, bad@host, @none and e@f.g.",
    "ips 1.2.3.4.5.6.7.8 300.1.1.1 0001.002.003.255 and 12.34.56.78",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 79927398713 or 0000000000000000000000",
    "call +1 (415) 555-0100 or +49 30 123456, fax +1, +123456789012345678",
    "#hash *star* 100% $5 & <b>|</b>",
    "it's they'll  double   spaces\n\n\ttabs don't 12345 3.14 ___",
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    """The texts with ids, and columns whose names the operators use themselves."""
    rows = [(i, t, ("en", "fr", None)[i % 3], f"s{i % 2}" if i % 5 else None, len(t or ""), i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, words int, term string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
