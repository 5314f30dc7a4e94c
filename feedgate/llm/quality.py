"""Rule-based quality of documents: repetition counts and distance from the language.

Two histograms are taken of every text: how its characters divide into
classes, and how often it uses each of the commonest words. The same
histograms, summed over the documents of a language, are its reference. A
text whose Jensen-Shannon distance from the reference is too large is not
written in that language as people write it. Junk among the documents shifts
their sum, so texts that are far from it are left out of a second one, which
is the reference. Short texts have unsteady histograms, so each distance
counts only from a minimum length on.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.text import spaced_words, text_or_empty
from feedgate.operators.attach import attach
from feedgate.sources.staging import stage

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that was for "
    "der die und von das ist nicht mit "
    "le la les et des que dans un "
    "el los de y en las por con"
).split()
SYMBOLS = "#*$%&|<>"
#: Characters counted by class; blanks, other alphabets and the rest come from lengths.
CLASSES = (SYMBOLS, string.ascii_uppercase, string.digits, ".,;:!?'\"()-")
BLANKS = " \t\n\x0b\x0c\r"
#: Least weight of a word that is not common. In languages that hardly use the common words, a few more or less then tell nothing.
OTHER_WEIGHT = 0.1
REPEAT_WINDOW = 8


def run_hashes(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """A hash of every run of ``size`` consecutive words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def repeated_words(runs: Column, size: int = REPEAT_WINDOW) -> Column:
    """How many words lie in runs that the text has twice or more, each word counted once.

    Sorted by hash, equal runs are neighbours; their starts, sorted again,
    tell how many new words each adds.
    """
    placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
    starts = lambda s: F.array_sort(F.transform(again(s), lambda x: x["i"]))
    first = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
    added = lambda a, i: F.struct((a["n"] + F.least(i - a["last"], F.lit(size))).alias("n"), i.alias("last"))
    # Going through an array of one element names the sorted runs, so that they are sorted once.
    counted = F.get(F.transform(F.array(placed), lambda s: F.aggregate(starts(s), first, added)["n"]), F.lit(0))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), counted).otherwise(F.lit(0))


def measure(docs: DataFrame, lang: str = "lang") -> DataFrame:
    """(doc_id, lang, counts, n_chars, classes, commons) for every row of ``docs``.

    ``counts`` has n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words. ``classes`` and ``commons`` are the two histograms; the
    last entries count the remaining letters and the words that are not common.
    """
    rows = docs.select("doc_id", F.col(lang).alias("lang"), text_or_empty("text").alias("text"), spaced_words("text").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    rows = rows.select(
        "doc_id",
        "lang",
        "text",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        F.array_join(F.regexp_extract_all("text", F.lit("[" + re.escape("".join(CLASSES)) + "]+"), F.lit(0)), "").alias("signs"),
        lines.alias("lines"),
        run_hashes(F.col("words")).alias("runs"),
        F.filter("words", lambda w: w.isin(COMMON_WORDS)).alias("common"),
    )
    chars = F.char_length("text")
    wide = F.octet_length("text") - chars
    signs = [F.char_length("signs") - F.char_length(F.translate("signs", c, "")) for c in CLASSES]
    classes = [*signs, chars - F.col("word_chars"), wide, F.col("word_chars") - F.char_length("signs")]
    counts = F.struct(
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("word_chars").cast("bigint").alias("word_chars"),
        signs[0].cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("runs")).cast("bigint").alias("n_repeat_words"),
    )
    each = F.array(*[F.size("common") - F.size(F.array_remove("common", w)) for w in COMMON_WORDS])
    return rows.select(
        "doc_id",
        "lang",
        counts.alias("counts"),
        chars.alias("n_chars"),
        F.array(*[c.cast("bigint") for c in classes]).alias("classes"),
        F.concat(each, F.array(F.col("n_words") - F.size("common"))).cast("array<bigint>").alias("commons"),
    )


def shares(histogram: Column) -> Column:
    """A histogram as shares of its sum."""
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    # Inside a transform, the sum would be taken again for every entry.
    return F.zip_with(histogram, F.array_repeat(total, F.size(histogram)), lambda x, t: F.when(t > 0, x / t).otherwise(0.0))


def common_shares(commons: Column, other_weight: Column) -> Column:
    """Shares of the common words and of all others, each of which counts ``other_weight``."""
    return shares(F.transform(commons, lambda x, i: x * F.when(i == len(COMMON_WORDS), other_weight).otherwise(1.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, from 0 for equal shares to 1 for shares without overlap."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    return F.sqrt(F.greatest(F.aggregate(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2), F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def language_references(measured: DataFrame, near: Column) -> DataFrame:
    """(lang, ref_classes, ref_commons, other_weight): the shares over the documents of each language.

    Only rows with ``near`` count, unless a language has none. The weight of
    other words gives them half of the reference, as much as the common ones;
    at full weight, they would hide which common words a text has.
    """
    n, m = len(CLASSES) + 3, len(COMMON_WORDS) + 1
    total = lambda x: F.coalesce(F.sum(F.when(near, x)), F.sum(x))
    sums = [total(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(n)] + [total(F.get("commons", F.lit(i))).alias(f"w{i}") for i in range(m)]
    pooled = measured.where(F.col("lang").isNotNull()).groupBy("lang").agg(*sums)
    commons = F.array(*[f"w{i}" for i in range(m)])
    common = sum((F.col(f"w{i}") for i in range(1, m - 1)), F.col("w0"))
    weight = F.greatest(common / F.greatest(F.col(f"w{m - 1}"), F.lit(1)), F.lit(OTHER_WEIGHT))
    pooled = pooled.select("lang", shares(F.array(*[f"c{i}" for i in range(n)])).alias("ref_classes"), commons.alias("commons"), weight.alias("other_weight"))
    return pooled.select("lang", "ref_classes", common_shares(F.col("commons"), F.col("other_weight")).alias("ref_commons"), "other_weight")


def judge(
    docs: DataFrame, lang: str = "lang", max_class_distance: float = 0.18, min_chars: int = 200, max_word_distance: float = 0.38, min_words: int = 100,
) -> DataFrame:
    """For every row: doc_id, the counts, class_distance, word_distance and ``natural``.

    ``natural`` is false if a distance that counts exceeds its limit. A
    distance is null where the text is shorter than its minimum or the row
    has no language; such rows are natural as far as the other one tells.
    Null and empty texts have zero counts.
    """
    natural = (F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance) & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance)
    long, wordy = F.col("n_chars") >= min_chars, F.col("counts.n_words") >= min_words
    measured = stage(measure(docs, lang), "text-measures")

    def compared(references: DataFrame) -> DataFrame:
        by_class = jensen_shannon(shares(F.col("classes")), F.col("ref_classes"))
        by_word = jensen_shannon(common_shares(F.col("commons"), F.col("other_weight")), F.col("ref_commons"))
        rows = attach(measured, "lang", stage(references, "language-references"))
        return rows.withColumns({"class_distance": F.when(long, by_class), "word_distance": F.when(wordy, by_word)})

    first = compared(language_references(measured, F.lit(True)))
    rows = compared(language_references(first, natural))
    return rows.select("doc_id", "counts.*", "class_distance", "word_distance", natural.alias("natural"))
