"""Personal data in texts: patterns propose spans, checks and context judge them.

A span starts with a score for its kind. A passed checksum (Luhn for payment
cards, mod 97 for bank accounts) raises it, and so do words such as "phone"
shortly before it. E-mail and IP addresses, cards and international numbers
are reported whenever they are well formed. Weaker patterns, such as a
telephone number without a country code, need a high score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.text import text_or_empty

CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
CHECKSUM_SCORE = 0.5
LEAST_SCORE = 0.6
#: Countries by the length of their international bank account numbers. It tells where a number ends and the next word begins.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    figures = F.split(F.reverse(digits(value)), "")
    worth = F.transform(figures, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.cast("int"))))
    return F.aggregate(worth, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97."""
    bare = F.upper(F.regexp_replace(value, "[^A-Za-z0-9]", ""))
    turned = F.split(F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4)), "")
    number = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0), lambda a, c: (a * F.when(c.between("0", "9"), 10).otherwise(100) + number(c)) % 97) == 1


def length_between(low: int, high: int):
    return lambda value: F.length(digits(value)).between(low, high)


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks.

    ``pattern`` never tries a run of characters twice, so a text of any
    length is read once. ``needs`` is a pattern that every text with such data
    has; others are skipped. ``valid`` must hold; ``checksum`` adds to the score.
    """

    name: str
    pattern: str
    needs: str
    score: float
    valid: object = None
    checksum: object = None
    context: str = ""
    always: bool = False


LOCAL = "[A-Za-z0-9._%+-]"
IBAN = "|".join(rf"(?:{'|'.join(c.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())
KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.8, context="mail|contact|kontakt|correo", always=True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6,
         valid=lambda v: F.forall(F.split(v, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.substring(F.ltrim(p, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255)),
         context="address|adresse|host|server", always=True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "[0-9]", 0.3, valid=lambda v: length_between(12, 19)(v) & luhn(v), checksum=luhn, context="card|visa|karte|carte|tarjeta", always=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, valid=length_between(9, 15), context="phone|call|tel|fax|mobile|handy", always=True),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", 0.2, checksum=mod_97, context="iban|account|konto|compte|cuenta"),
    Kind("national_phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", r"[0-9]{3}[\x20.-][0-9]{4}", 0.4, context="phone|call|tel|fax|mobile|handy"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-[0-9]{2}-", 0.4, context="ssn|social security"),
)


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Spans (start, rank, kind, end, score) of one kind, in order, by code points.

    The texts between the matches give the places of the matches.
    """
    found, between = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)
    step = lambda a, x: F.struct(
        (a["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
        F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(x["gap"])).alias("start"), x["value"].alias("value")))).alias("spans"),
    )
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    none = F.array().cast("array<struct<start:int,value:string>>")
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]

    def judged(s: Column) -> Column:
        score = F.lit(kind.score)
        if kind.checksum:
            score = score + F.when(kind.checksum(s["value"]), CHECKSUM_SCORE).otherwise(0.0)
        if kind.context:
            before = F.substr(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS)))
            score = score + F.when(F.lower(before).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), (s["start"] + F.length(s["value"])).alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    kept = F.filter(placed, lambda s: kind.valid(s["value"])) if kind.valid else placed
    spans = F.transform(kept, judged)
    if not kind.always:
        spans = F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.needs), spans).otherwise(F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """(doc_id, spans) for every row: spans by start, then in the order of ``kinds``.

    Starts and ends count code points, ends are exclusive, and kinds may
    overlap. Null and empty texts have no spans; repeated rows are each
    searched.
    """
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    each = rows.select("doc_id", *[spans_of(F.col("text"), k, i).alias(k.name) for i, k in enumerate(kinds)])
    return each.select("doc_id", F.array_sort(F.concat(*[k.name for k in kinds])).alias("spans"))
