"""The full lead import.

Each feed row takes the first outcome that applies:

1. ``malformed``: a numeric field fails strict typing;
2. ``missing_required``: leadNumber, customerId, primaryContactId, leadName
   or PartyUsageCode is null;
3. ``missing_product``: productGroupId is null (neither rejected nor
   accepted);
4. ``unknown_customer`` / 5. ``unknown_contact``: the key is not an active,
   recent party; 6. ``unknown_product``: the group has no US row;
7. ``update``: the lead number already exists (recently);
8. ``duplicate``: not the survivor of its lead number;
9. ``insert``.

Plan shape: the three key checks and the existing-number check are left
joins against unique key sets with hot keys treated apart
(:mod:`feedgate.operators.lookup`). Every row has a number that tells it from its
copies. Where a key set is too large to broadcast, only keys and row numbers are
shuffled. Only rows that share their lead number are compared to find its survivor,
the ``min`` of a nulls-last sort struct. The survivors are put in order to get
their ids (:mod:`feedgate.operators.numbering`), which join the rows by row number.

An import that needs ids and checks parties and products by broadcasts does all this in one
move of the rows past those checks: see :func:`number_passed`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, FULL_IMPORT_AUDIT, Audit, Clock
from feedgate.functions.ordering import asc_nulls_last, nulls_last_struct
from feedgate.functions.typing import LEAD_FEED, MALFORMED, RAW_PREFIX, corrupt_record_text, parse_integer, raw_text, type_feed
from feedgate.operators.attach import broadcast_if_small
from feedgate.operators.lookup import KeySet, find_hot_keys, fits_broadcast, flag_member, lookup_join
from feedgate.operators.numbering import number_marked, number_rows
from feedgate.operators.report import outcome_counts
from feedgate.operators.sinks import csv_sink_append, csv_sink_overwrite
from feedgate.plans.lookups import existing_lead_keys, party_keys, product_group_keys
from feedgate.sources.csv import CORRUPT
from feedgate.sources.snapshot import bucketed_snapshot, lookup_snapshot
from feedgate.sources.staging import stage

# Outcomes of the full import, in precedence order.
LEAD_OUTCOMES = (
    "malformed",
    "missing_required",
    "missing_product",
    "unknown_customer",
    "unknown_contact",
    "unknown_product",
    "update",
    "duplicate",
    "insert",
)
REQUIRED = ("leadNumber", "customerId", "primaryContactId", "leadName", "PartyUsageCode")
SURVIVOR_FIELDS = [n for n in LEAD_FEED.names if n != "leadNumber"]
LOCATION = ["feed_file", "line_no"]
#: Tells the rows of one import apart, exact copies included.
ROW = "__row"
CANDIDATE = "candidate"
FILE_RANK = "__file_rank"


@dataclass
class LeadKeySets:
    """The three lookup key sets a lead is checked against, with size bounds."""

    parties: KeySet
    products: KeySet
    existing: KeySet

    def __post_init__(self):
        for name in ("parties", "products", "existing"):
            v = getattr(self, name)
            if not isinstance(v, KeySet):
                setattr(self, name, KeySet(v))

    @classmethod
    def from_tables(cls, parties, product_groups, existing_leads, clock: Clock = DEFAULT_CLOCK):
        """Key sets bounded by the row counts of their source tables (a
        metadata read for Parquet)."""
        return cls(KeySet(party_keys(parties, clock), parties.count()),
                   KeySet(product_group_keys(product_groups), product_groups.count()),
                   KeySet(existing_lead_keys(existing_leads, clock), existing_leads.count()))

    def shuffled_lookups(self) -> list[str]:
        """Feed columns whose lookup is too large to broadcast."""
        cols = []
        if not self.parties.broadcastable():
            cols += ["customerId", "primaryContactId"]
        if not self.products.broadcastable():
            cols.append("productGroupId")
        if not self.existing.broadcastable():
            cols.append("leadNumber")
        return cols


def early_outcome() -> Column:
    """Outcomes decided by the row alone: malformed, missing fields."""
    any_missing = F.lit(False)
    for c in REQUIRED:
        any_missing = any_missing | F.col(c).isNull()
    return (
        F.when(F.col(MALFORMED), "malformed")
        .when(any_missing, "missing_required")
        .when(F.col("productGroupId").isNull(), "missing_product")
    )


def lead_hot_keys(feed: DataFrame, columns: list[str] | None = None) -> dict[str, list]:
    """Key values frequent enough to overfill a task, for the given key columns (all three by default; none means no pass at all)."""
    exprs = {
        "customerId": parse_integer("customerId", "long"),
        "primaryContactId": parse_integer("primaryContactId", "long"),
        "productGroupId": parse_integer("productGroupId", "long"),
        "leadNumber": F.col("leadNumber"),
    }
    cols = list(exprs) if columns is None else columns
    if not cols:
        return {}
    return find_hot_keys(feed, {c: exprs[c] for c in cols})


def screen_leads(feed: DataFrame) -> DataFrame:
    """Typed rows with ``early`` set for malformed or incomplete rows."""
    return type_feed(feed, LEAD_FEED).withColumn("early", early_outcome())


def dealt_by(rows: DataFrame) -> list[str]:
    """Few and short columns that tell rows apart well enough to deal them over all tasks."""
    return [ROW] if ROW in rows.columns else ["leadNumber", "line_no"]


def check_keys(rows: DataFrame, keys: LeadKeySets, hot: dict[str, list] | None = None) -> DataFrame:
    """Customer, then contact, then product check; the first failing check wins. Adds ``fk_reason``.

    A contact is looked up only if the customer is known. Products are looked up first, because
    their keys are few: the other lookups then need not carry the product group along.
    """
    hot = hot or {}
    spread = dealt_by(rows)
    complete = F.col("early").isNull()
    rows = flag_member(rows, F.when(complete, F.col("productGroupId")), keys.products, "product_ok",
                       hot=hot.get("productGroupId"), spread=spread)
    rows = flag_member(rows, F.when(complete, F.col("customerId")), keys.parties, "customer_ok",
                       hot=hot.get("customerId"), spread=spread)
    cust = complete & F.col("customer_ok")
    rows = flag_member(rows, F.when(cust, F.col("primaryContactId")), keys.parties, "contact_ok",
                       hot=hot.get("primaryContactId"), spread=spread)
    reason = (
        F.when(~complete, F.lit(None))
        .when(~F.col("customer_ok"), "unknown_customer")
        .when(~F.col("contact_ok"), "unknown_contact")
        .when(~F.col("product_ok"), "unknown_product")
    )
    return rows.withColumn("fk_reason", reason)


def past_key_checks(rows: DataFrame) -> DataFrame:
    """Rows that pass every key check. Each check is a condition of its own, so Spark drops a row right after the check that it fails."""
    return rows.filter(F.col("early").isNull() & F.col("product_ok") & F.col("customer_ok") & F.col("contact_ok"))


def split_existing(rows: DataFrame, keys: LeadKeySets, hot: dict[str, list] | None = None) -> DataFrame:
    """Mark rows past every key check whose lead number exists (``is_existing``)
    and set the provisional ``outcome`` (``candidate`` for insert candidates)."""
    hot = hot or {}
    passed = F.col("early").isNull() & F.col("fk_reason").isNull()
    rows = flag_member(rows, F.when(passed, F.col("leadNumber")), keys.existing, "is_existing",
                       hot=hot.get("leadNumber"), spread=dealt_by(rows))
    outcome = F.coalesce(
        F.col("early"), F.col("fk_reason"),
        F.when(F.col("is_existing"), F.lit("update")).otherwise(F.lit(CANDIDATE)),
    )
    return rows.withColumn("outcome", outcome)


def survivor_order(file_rank: Column) -> Column:
    """Sort struct: file order, the twelve other fields ascending nulls last, then location; the least row survives."""
    return F.struct(file_rank.alias("r"), nulls_last_struct(SURVIVOR_FIELDS).alias("k"), F.col("feed_file").alias("f"), F.col("line_no").alias("l"))


def pick_survivors(rows: DataFrame, hot: dict[str, list] | None = None, file_rank: Column | None = None, start_id: int | None = None,
                   texts: DataFrame | None = None) -> DataFrame:
    """Tell inserts from duplicates among the candidates of staged ``rows``; ``is_survivor`` marks the inserts.

    With ``file_rank``, candidates of a lead number in files after the first
    file that has one become updates: that file inserted the number first.
    With ``start_id``, inserts get a ``lead_id`` from there on in (file order, lead number) order.
    Only rows that share their lead number are brought together and compared by their fields. These come from
    ``texts``, a table with the same row numbers, if ``rows`` lack them. What is found out joins the rows by row number.
    """
    is_candidate = F.col("outcome") == CANDIDATE
    candidates = rows.filter(is_candidate)
    rank = file_rank if file_rank is not None else F.lit(0)
    numbers = candidates.groupBy(F.col("leadNumber").alias("__number")).agg(F.min(rank).alias(FILE_RANK), F.count(F.lit(1)).alias("__n"))
    shared = stage(numbers.filter(F.col("__n") > 1).drop("__n"), "lead-shared-numbers")
    small, hot_numbers = fits_broadcast(shared), (hot or {}).get("leadNumber")
    if hot_numbers is None and not small:
        hot_numbers = find_hot_keys(candidates, {"leadNumber": F.col("leadNumber")})["leadNumber"]
    rivals = lookup_join(candidates.select(ROW, "leadNumber"), F.col("leadNumber"), shared, "__number", hot=hot_numbers, small=small)
    rivals = stage(rivals.filter(F.col("__rk").isNotNull()).select(ROW, F.col("__rk").alias("__number"), FILE_RANK), "lead-rivals")
    least = F.min(F.struct(survivor_order(rank).alias("order"), ROW)).alias("least")
    fields = rows if texts is None else texts
    best = fields.join(broadcast_if_small(rivals.select(ROW, "__number")), ROW).groupBy("__number").agg(least).select(F.col(f"least.{ROW}").alias("__best"))
    compared = rivals.join(best, F.col(ROW) == F.col("__best"), "left").select(F.col(ROW).alias("__rival"), FILE_RANK, F.col("__best").isNotNull().alias("__least"))
    rows = rows.join(broadcast_if_small(stage(compared, "lead-compared")), F.col(ROW) == F.col("__rival"), "left")
    rows = rows.withColumn("is_survivor", is_candidate & F.coalesce("__least", F.lit(True)))
    if start_id is not None:
        inserts = rows.filter(F.col("is_survivor")).select(F.col(ROW).alias("__insert"), rank.alias("__order"), F.col("leadNumber").alias("__number"))
        ids = number_rows(inserts, [F.col("__order").asc(), F.col("__number").asc()], "lead_id", start=start_id).select("__insert", "lead_id")
        rows = rows.join(ids, F.col(ROW) == F.col("__insert"), "left").drop("__insert")
    outcome = F.when(~is_candidate, F.col("outcome")).when(F.col("is_survivor"), "insert").when(F.col(FILE_RANK) != rank, "update").otherwise("duplicate")
    return rows.withColumn("outcome", outcome).drop("__rival", "__least", FILE_RANK)


def classify_leads(feed: DataFrame, keys: LeadKeySets, hot: dict[str, list] | None = None,
                   file_rank: Column | None = None, start_id: int | None = None) -> DataFrame:
    """The feed with the ``outcome`` of every row, and with ``lead_id`` if ``start_id`` is given.

    ``hot`` maps key columns to their hot values; by default the raw feed is
    scanned once for the columns whose lookup is too large to broadcast.

    The rows are written once before survivors are picked, so the feed scan and
    the key joins run only once. If a lookup is too large to broadcast, only the keys of the rows
    are shuffled to it, and the result joins the other columns by row number: a caller
    moves no more columns than it reads. One that reads the result several times should stage it.
    """
    if hot is None:
        hot = lead_hot_keys(feed, keys.shuffled_lookups())
    feed = feed.withColumn(ROW, F.monotonically_increasing_id())
    if not keys.shuffled_lookups():
        return pick_survivors(stage(split_existing(check_keys(screen_leads(feed), keys, hot), keys, hot), "lead-checked"), hot, file_rank, start_id)
    rows = screen_leads(stage(feed, "lead-feed"))
    ranked = [c for c in ("received_at", "feed_file") if file_rank is not None]
    narrow = rows.select(ROW, "early", "leadNumber", "customerId", "primaryContactId", "productGroupId", *ranked)
    checked = split_existing(check_keys(narrow, keys, hot), keys, hot).drop("early", "customerId", "primaryContactId", "productGroupId")
    picked = pick_survivors(stage(checked, "lead-checked"), hot, file_rank, start_id, rows)
    return rows.join(picked.drop("leadNumber", *ranked), ROW)


def classify_columns(feed: DataFrame, keys: LeadKeySets, columns: list[str], hot: dict[str, list] | None = None, rejects: bool = True) -> DataFrame:
    """:func:`classify_leads` for a caller that reads only ``columns`` of the feed, and without ``rejects`` only updates, duplicates and inserts.

    Where a lookup is too large to broadcast, these columns travel with the keys, so the feed is neither
    written nor joined again. The fields that decide between rows of one lead number travel only with
    rows whose number was sent more than once.
    """
    if hot is None:
        hot = lead_hot_keys(feed, keys.shuffled_lookups())
    if not keys.shuffled_lookups():
        return classify_leads(feed, keys, hot)
    sent = feed.filter(F.col("leadNumber").isNotNull()).groupBy(F.col("leadNumber").alias("__sent")).count()
    repeated = stage(sent.filter(F.col("count") > 1).select("__sent"), "lead-repeated-numbers")
    if not fits_broadcast(repeated):
        return classify_leads(feed, keys, hot)
    rows = screen_leads(feed).join(F.broadcast(repeated), F.col("leadNumber") == F.col("__sent"), "left")
    rows = rows.withColumn("__fields", F.when(F.col("__sent").isNotNull(), F.struct(*SURVIVOR_FIELDS, *LOCATION)))
    rows = check_keys(rows, keys, hot)
    rows = split_existing(rows if rejects else past_key_checks(rows), keys, hot)
    kept = [c for c in columns if c != "leadNumber"]
    rows = stage(rows.select(F.monotonically_increasing_id().alias(ROW), "leadNumber", "outcome", "__fields", *kept), "lead-checked")
    is_candidate = F.col("outcome") == CANDIDATE
    alone = rows.filter(F.col("__fields").isNull()).drop("__fields").withColumn("is_survivor", is_candidate)
    alone = alone.withColumn("outcome", F.when(is_candidate, "insert").otherwise(F.col("outcome")))
    rivals = rows.filter(F.col("__fields").isNotNull())
    return alone.unionByName(pick_survivors(rivals.drop("__fields"), hot, texts=rivals.select(ROW, "__fields.*")))


def stays_in_place(feed: DataFrame, keys: LeadKeySets, hot: dict[str, list] | None = None) -> bool:
    """Whether parties and products are checked by broadcasts, and no lead number has too many rows for one task."""
    if not (keys.parties.broadcastable() and keys.products.broadcastable()):
        return False
    hot_numbers = (hot or {}).get("leadNumber")
    return not (lead_hot_keys(feed, ["leadNumber"])["leadNumber"] if hot_numbers is None else hot_numbers)


def number_passed(passed: DataFrame, existing: KeySet, start_id: int = 1, columns: list[str] | None = None) -> DataFrame:
    """``outcome`` and ``lead_id`` of rows past every key check; with ``columns``, only the inserts with their number and these.

    The existing lead numbers are put among the rows in the order of numbers. All rows of one number
    then lie together, so one move of the rows finds updates, survivors and ids. No number may have too many rows for one task.
    """
    known = existing.df.select(F.col(existing.df.columns[0]).alias("leadNumber"), F.lit(True).alias("__known"))
    together = passed.withColumn("__known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    parts = int(passed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_number = Window.partitionBy("leadNumber").orderBy(F.col("__known").desc(), *asc_nulls_last(SURVIVOR_FIELDS), *LOCATION)
    rows = together.repartitionByRange(parts, "leadNumber").withColumns({
        "is_existing": F.first("__known").over(by_number), "__nth": F.row_number().over(by_number)})
    rows = rows.filter(~F.col("__known")).withColumn("is_survivor", ~F.col("is_existing") & (F.col("__nth") == 1)).drop("__known", "__nth")
    if columns is None:
        rows = rows.withColumn("outcome", F.when(F.col("is_existing"), "update").when(F.col("is_survivor"), "insert").otherwise("duplicate"))
    else:
        rows = rows.filter("is_survivor").select("leadNumber", "is_survivor", *columns)
    return number_marked(rows, "is_survivor", [F.col("leadNumber").asc()], "lead_id", start_id)


def numbered_inserts(feed: DataFrame, keys: LeadKeySets, columns: list[str], hot: dict[str, list] | None = None) -> DataFrame:
    """The inserted leads with their number, ``lead_id`` and ``columns``."""
    if stays_in_place(feed, keys, hot):
        passed = past_key_checks(check_keys(screen_leads(feed), keys, hot))
        return number_passed(passed.select(*LEAD_FEED.names, *LOCATION), keys.existing, columns=columns).drop("is_survivor")
    return classify_leads(feed, keys, hot, start_id=1).filter(F.col("is_survivor")).select("leadNumber", "lead_id", *columns)


def store_classified(feed: DataFrame, keys: LeadKeySets, start_id: int = 1) -> DataFrame:
    """:func:`classify_leads` with ids, stored for several readers. Refused rows are written where they are read."""
    if not stays_in_place(feed, keys):
        return stage(classify_leads(feed, keys, start_id=start_id), "lead-classified")
    rows = check_keys(screen_leads(feed), keys)
    refusal = F.coalesce("early", "fk_reason")
    checks = ["early", "fk_reason", "product_ok", "customer_ok", "contact_ok"]
    refused = stage(rows.withColumn("outcome", refusal).filter(F.col("outcome").isNotNull()).drop(*checks), "lead-refused")
    # the text of a number is kept only where it is not the way the number is written anyway
    text = {RAW_PREFIX + n: F.col(n).cast("string") for n, _ in LEAD_FEED.numeric}
    passed = past_key_checks(rows).drop(*checks).withColumns({c: F.when(F.col(c) != t, F.col(c)) for c, t in text.items()})
    passed = number_passed(passed, keys.existing, start_id).withColumns({c: F.coalesce(c, t) for c, t in text.items()})
    refused = refused.withColumns({"is_existing": F.lit(False), "is_survivor": F.lit(False), "lead_id": F.lit(None).cast("bigint")})
    return passed.unionByName(refused)


def typed_columns(classified: DataFrame) -> DataFrame:
    """Classified rows without the numbers as received, which only quarantines need."""
    return classified.drop(*[RAW_PREFIX + n for n, _ in LEAD_FEED.numeric])


def merged_rows(classified: DataFrame) -> DataFrame:
    """The classified rows that change the leads target: updates and inserts."""
    return typed_columns(classified).filter(F.col("outcome").isin("update", "insert"))


def lead_report(classified: DataFrame) -> DataFrame:
    """Feed rows per outcome, all nine present."""
    return outcome_counts(classified, LEAD_OUTCOMES)


def lead_rows(inserts: DataFrame, audit: Audit = FULL_IMPORT_AUDIT) -> DataFrame:
    """Parent rows of the leads target."""
    return inserts.select(
        F.col("lead_id").alias("LEAD_ID"),
        F.col("leadNumber").alias("LEAD_NUMBER"),
        F.col("customerId").alias("CUSTOMER_ID"),
        F.col("primaryContactId").alias("PRIMARY_CONTACT_ID"),
        F.col("leadName").alias("LEAD_NAME"),
        F.col("dealSize").alias("DEAL_SIZE"),
        F.col("city"),
        F.col("state"),
        F.col("BudgetAmount").alias("BUDGET_AMOUNT"),
        *audit.columns(),
    )


def lead_resource_rows(inserts: DataFrame, audit: Audit = FULL_IMPORT_AUDIT, start: int = 1) -> DataFrame:
    """Child rows of lead_resources: the contact of each inserted lead."""
    return inserts.select(
        F.col("lead_id").alias("LEAD_ID"),
        F.col("PartyUsageCode").alias("PARTY_USAGE_CODE"),
        F.col("primaryContactId").alias("PARTY_ID"),
        F.col("PartyRole").alias("PARTY_ROLE"),
        (F.col("lead_id") + F.lit(start - 1)).alias("LEAD_RESOURCE_ID"),
        *audit.columns(),
    )


def lead_item_rows(inserts: DataFrame, audit: Audit = FULL_IMPORT_AUDIT, start: int = 1) -> DataFrame:
    """Child rows of lead_items: the product group of each inserted lead."""
    return inserts.select(
        F.col("lead_id").alias("LEAD_ID"),
        F.col("productGroupId").alias("PRODUCT_GROUP_ID"),
        F.col("currCode").alias("CONV_CURR_CODE"),
        (F.col("lead_id") + F.lit(start - 1)).alias("PROD_ASSOC_ID"),
        *audit.columns(),
    )


def quarantine_rows(rows: DataFrame, with_corrupt_record: bool = False) -> DataFrame:
    """Rejected rows with location, the feed fields as received and a reason."""
    cols = [F.col("feed_file"), F.col("line_no"), *raw_text(LEAD_FEED)]
    if with_corrupt_record:
        line = corrupt_record_text(LEAD_FEED)
        if CORRUPT in rows.columns:
            line = F.coalesce(F.col(CORRUPT), line)
        cols.append(line.alias("raw_record"))
    return rows.select(*cols, F.col("outcome").alias("reason"))


def outcome_rows(numbered: DataFrame) -> DataFrame:
    """One row per feed row: location, lead number, outcome and lead_id."""
    return numbered.select("feed_file", "line_no", "leadNumber", "outcome", "lead_id")


def parquet_target(base: str):
    """A target writer for one run: Parquet under ``base/<table>``, replaced if the run is repeated."""
    def write(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{base.rstrip('/')}/{table}")
    return write


@dataclass
class LeadImportResult:
    outcomes: DataFrame
    report: DataFrame
    inserts: DataFrame
    targets_written: bool
    #: Every feed row with all its columns, ``outcome`` and ``lead_id``.
    rows: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def load_key_snapshots(spark: SparkSession, snapshot_dir: str, parties, product_groups, existing_leads,
                       clock: Clock = DEFAULT_CLOCK, refresh: bool = False) -> LeadKeySets:
    """Key sets from snapshots under ``snapshot_dir``, written on first use; party keys in buckets if there can be too many to broadcast."""
    d = snapshot_dir.rstrip("/")
    people = party_keys(parties, clock)
    kept = lookup_snapshot if KeySet(people, parties.count()).broadcastable() else bucketed_snapshot
    snaps = [
        kept(spark, f"{d}/party_keys", lambda: people, refresh),
        lookup_snapshot(spark, f"{d}/product_group_keys", lambda: product_group_keys(product_groups), refresh),
        lookup_snapshot(spark, f"{d}/existing_lead_keys", lambda: existing_lead_keys(existing_leads, clock), refresh),
    ]
    return LeadKeySets(*[KeySet(s, s.count()) for s in snaps])


def run_lead_import(
    spark: SparkSession,
    feed: DataFrame,
    parties: DataFrame,
    product_groups: DataFrame,
    existing_leads: DataFrame,
    out_dir: str,
    *,
    snapshot_dir: str | None = None,
    clock: Clock = DEFAULT_CLOCK,
    audit: Audit = FULL_IMPORT_AUDIT,
    refresh_snapshots: bool = False,
    write_target=None,
    start_id: int = 1,
) -> LeadImportResult:
    """Run the whole import file to file.

    Writes the format quarantine (replacing the previous run's), the
    invalid quarantine (missing required fields, then key failures
    appended), then leads, lead_resources and lead_items (parent first;
    nothing when there is no insert) and the run report. The classified
    feed is materialised once; every output is a projection of it.
    Targets are written through ``write_target(df, table)``, by default to
    Parquet under ``out_dir/targets``, where a repeated run replaces its own rows.
    """
    out = out_dir.rstrip("/")
    keys = load_key_snapshots(spark, snapshot_dir or f"{out}/snapshots", parties, product_groups,
                              existing_leads, clock, refresh_snapshots)
    rows = store_classified(feed, keys, start_id)
    paths = {
        "format_quarantine": f"{out}/quarantine/format",
        "invalid_quarantine": f"{out}/quarantine/invalid",
        "report": f"{out}/report",
    }
    csv_sink_overwrite(quarantine_rows(rows.filter(F.col("outcome") == "malformed"), True),
                       paths["format_quarantine"])
    csv_sink_overwrite(quarantine_rows(rows.filter(F.col("outcome") == "missing_required")),
                       paths["invalid_quarantine"])
    csv_sink_append(
        quarantine_rows(rows.filter(F.col("outcome").isin("unknown_customer", "unknown_contact", "unknown_product"))),
        paths["invalid_quarantine"],
    )
    inserts = rows.filter(F.col("is_survivor"))
    writer = write_target or parquet_target(f"{out}/targets")
    wrote = not inserts.isEmpty()
    if wrote:
        writer(lead_rows(inserts, audit), "leads")
        writer(lead_resource_rows(inserts, audit), "lead_resources")
        writer(lead_item_rows(inserts, audit), "lead_items")
    report = lead_report(rows)
    report.write.mode("overwrite").parquet(paths["report"])
    return LeadImportResult(
        outcomes=outcome_rows(rows),
        report=spark.read.parquet(paths["report"]),
        inserts=inserts,
        targets_written=wrote,
        rows=rows,
        paths=paths,
    )
