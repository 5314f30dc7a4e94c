"""Strict typing of text fields.

Feeds arrive as text. A numeric field is well formed when it is null or its
whole text is an optional sign followed by ASCII digits and the value fits
the declared type. Anything else (spaces, decimal points, separators,
overflow) makes the row malformed. Everything here is a built-in Spark
expression, so typing stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-text match of a signed decimal integer; \A and \z anchor the entire
# value, so a trailing newline or space does not slip through.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType()}


def parse_integer(col: Column | str, dtype: str) -> Column:
    """Typed value of an integer text field, null when absent or malformed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(dtype))


def is_bad_integer(col: Column | str, dtype: str) -> Column:
    """True when the text is present but is not a valid value of the type."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_integer(c, dtype).isNull()


@dataclass(frozen=True)
class FeedSchema:
    """Ordered fields of a flat feed with their declared types."""

    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def numeric(self) -> list[tuple[str, str]]:
        return [(n, t) for n, t in self.fields if t != "string"]

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in self.fields])

    def prefix(self, n: int) -> "FeedSchema":
        return FeedSchema(self.fields[:n])


# The full lead feed: thirteen columns in file order with their declared types.
LEAD_FEED = FeedSchema((
    ("leadNumber", "string"),
    ("customerId", "long"),
    ("primaryContactId", "long"),
    ("leadName", "string"),
    ("dealSize", "int"),
    ("city", "string"),
    ("state", "string"),
    ("Country", "string"),
    ("PartyUsageCode", "string"),
    ("PartyRole", "string"),
    ("productGroupId", "long"),
    ("currCode", "string"),
    ("BudgetAmount", "int"),
))

# The simple lead import reads the first eight columns of the same feed.
SIMPLE_LEAD_FEED = LEAD_FEED.prefix(8)

# The account feed: ten columns in file order with their declared types.
ACCOUNT_FEED = FeedSchema((
    ("PartyNumber", "string"),
    ("OrganizationName", "string"),
    ("YearEstablished", "int"),
    ("YearIncorporated", "int"),
    ("StockSymbol", "string"),
    ("CEOName", "string"),
    ("ControlYear", "int"),
    ("DUNSNumber", "int"),
    ("DomesticUltimateDUNSNumber", "int"),
    ("GlobalUltimateDUNSNumber", "int"),
))

RAW_PREFIX = "raw_"
MALFORMED = "is_malformed"


def malformed_flag(schema: FeedSchema, prefix: str = "") -> Column:
    """True when any numeric field of the row fails strict typing."""
    flags = [is_bad_integer(prefix + n, t) for n, t in schema.numeric]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def type_feed(df: DataFrame, schema: FeedSchema) -> DataFrame:
    """Replace numeric text fields by typed values.

    The original text of every numeric field is kept as ``raw_<name>`` so
    quarantines can show exactly what arrived, and ``is_malformed`` marks
    rows that fail typing. Other columns pass through untouched.
    """
    numeric = dict(schema.numeric)
    bad = malformed_flag(schema)
    if "_corrupt_record" in df.columns:
        bad = bad | F.col("_corrupt_record").isNotNull()
    cols = []
    for name in df.columns:
        if name in numeric:
            cols.append(parse_integer(name, numeric[name]).alias(name))
            cols.append(F.col(name).alias(RAW_PREFIX + name))
        else:
            cols.append(F.col(name))
    return df.select(*cols, bad.alias(MALFORMED))


def raw_text(schema: FeedSchema) -> list[Column]:
    """The feed fields as originally received, in schema order."""
    numeric = dict(schema.numeric)
    return [F.col(RAW_PREFIX + n).alias(n) if n in numeric else F.col(n) for n in schema.names]


def corrupt_record_text(schema: FeedSchema) -> Column:
    """Fields joined with commas in schema order, null fields as empty text."""
    return F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in raw_text(schema)])
