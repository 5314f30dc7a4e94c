"""Removal of a site's boilerplate lines by how many of its pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.operators.attach import attach
from feedgate.sources.staging import stage

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """96 hash bits of a line, enough to tell a site's lines apart."""
    return F.struct(F.xxhash64(line).alias("h"), F.hash(line).alias("g"))


def filled(lines: Column) -> Column:
    """The lines that hold more than blanks."""
    return F.filter(lines, lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)


def boilerplate_lines(pages: DataFrame, host: str, text: str = "text", max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """(host, drop): for each host, the keys of lines on too many of its pages.

    A line is boilerplate if it stands on at least ``min_pages`` pages of the
    host and on more than ``max_ratio`` of them. Pages with equal text count
    once: a page that was stored many times does not make its own lines
    boilerplate. At most (lines a page) / ``max_ratio`` lines can be that
    frequent, so the list of a host is short.
    """
    body = F.col(text)
    found = pages.where(body.isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64(body).alias("page"), F.explode(F.array_distinct(F.transform(filled(F.split(body, "\n")), line_key))).alias("line")
    )
    counts = found.distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = pages.where(body.isNotNull()).select(F.col(host).alias("site"), F.xxhash64(body).alias("page")).distinct()
    totals = totals.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    common = counts.where(F.col("n") >= min_pages).join(totals, F.col("host").eqNullSafe(F.col("site")))
    common = common.where(F.col("n") > F.lit(max_ratio) * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("line").alias("drop"))


def drop_boilerplate(pages: DataFrame, host: str, text: str = "text", max_ratio: float = 0.05, min_pages: int = 5, counts: bool = True) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and two counts added.

    ``n_lines`` counts the lines that hold more than blanks, ``n_dropped``
    those removed. All rows stay, in any case with their other columns; a
    page of nothing but boilerplate becomes empty, a null text stays null
    with zero lines, and pages without a host form a site of their own. Columns
    that have the names of the counts are replaced; without ``counts`` none is added or replaced.
    """
    drop = stage(boilerplate_lines(pages, host, text, max_ratio, min_pages), "boilerplate")
    known = drop.select(F.coalesce(F.concat(F.lit("="), F.col("host").cast("string")), F.lit("-")).alias("__site"), F.col("drop").alias("__drop"))
    site = F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("-"))
    rows = attach(pages.withColumn("__site", site), "__site", known)
    body, nothing = F.col(text), F.array().cast(known.schema["__drop"].dataType)
    lines = F.split(body, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(F.coalesce("__drop", nothing), line_key(x)))
    rows = rows.withColumn("__kept", F.when(F.col("__drop").isNull(), lines).otherwise(kept))
    n_lines = F.when(body.isNull(), 0).otherwise(F.size(filled(lines)))
    added = {"n_lines": n_lines, "n_dropped": F.when(body.isNull(), 0).otherwise(F.size(lines) - F.size("__kept"))} if counts else {}
    return rows.select(
        *[F.array_join("__kept", "\n").alias(c) if c == text else F.col(f"`{c}`") for c in pages.columns if c.lower() not in added],
        *[c.cast("bigint").alias(name) for name, c in added.items()],
    )
