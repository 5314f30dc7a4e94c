"""Queries over the full lead import, each a function of (spark, tables_dir).

``tables_dir`` holds the input tables as ``<name>.parquet``. Every query
classifies the whole feed exactly as the import does; most use only the
prefix of the plan they need (typing, key checks, existing split,
survivors), and only queries that need ``lead_id`` materialise the
classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK
from feedgate.functions.typing import LEAD_FEED, MALFORMED, raw_text, type_feed
from feedgate.operators.lookup import fits_broadcast, lookup_join
from feedgate.operators.report import first_rows_per_group, outcome_counts
from feedgate.plans.lead_import import (
    CANDIDATE,
    LeadKeySets,
    check_keys,
    classify_columns,
    classify_leads,
    lead_hot_keys,
    lead_item_rows,
    lead_report,
    lead_resource_rows,
    lead_rows,
    merged_rows,
    numbered_inserts,
    past_key_checks,
    quarantine_rows,
    run_lead_import,
    screen_leads,
    split_existing,
)
from feedgate.sources.staging import new_path, stage
from feedgate.sources.store import TableStore, files_of
from feedgate.sources.tables import read_feed, read_table

REJECT_REASONS = ("malformed", "missing_required", "missing_product", "unknown_customer",
                  "unknown_contact", "unknown_product", "duplicate")

#: Feed columns that each target table takes from an inserted lead, besides its number.
LEAD_FIELDS = ("customerId", "primaryContactId", "leadName", "dealSize", "city", "state", "BudgetAmount")
RESOURCE_FIELDS = ("PartyUsageCode", "primaryContactId", "PartyRole")
ITEM_FIELDS = ("productGroupId", "currCode")


def _tables(spark: SparkSession, base: str):
    return (read_feed(spark, base, "lead_feed"), read_table(spark, base, "parties"),
            read_table(spark, base, "product_groups"), read_table(spark, base, "existing_leads"))


def _keys(parties, product_groups, existing) -> LeadKeySets:
    return LeadKeySets.from_tables(parties, product_groups, existing, DEFAULT_CLOCK)


def _hot(spark: SparkSession, base: str, keys: LeadKeySets) -> dict[str, list]:
    """Hot values of the key columns whose lookup needs a shuffle join."""
    return lead_hot_keys(read_table(spark, base, "lead_feed"), keys.shuffled_lookups())


def _checked(spark: SparkSession, base: str):
    """Typed rows after the three key checks, each standing for itself."""
    feed, parties, groups, existing = _tables(spark, base)
    keys = _keys(parties, groups, existing)
    hot = _hot(spark, base, keys)
    return check_keys(screen_leads(feed), keys, hot), keys, hot


def _split(spark, base):
    rows, keys, hot = _checked(spark, base)
    return split_existing(rows, keys, hot), hot


def _split_passed(spark, base):
    """Updates and insert candidates."""
    rows, keys, hot = _checked(spark, base)
    return split_existing(past_key_checks(rows), keys, hot)


def _classified(spark, base, **options):
    feed, parties, groups, existing = _tables(spark, base)
    keys = _keys(parties, groups, existing)
    return classify_leads(feed, keys, _hot(spark, base, keys), **options)


def _numbered(spark, base):
    return _classified(spark, base, start_id=1)


def _classified_columns(spark, base, *columns, rejects=True):
    feed, parties, groups, existing = _tables(spark, base)
    keys = _keys(parties, groups, existing)
    return classify_columns(feed, keys, list(columns), _hot(spark, base, keys), rejects)


def _inserts(spark, base, *columns):
    """The inserted leads with their number and ``columns``."""
    return _classified_columns(spark, base, *columns, rejects=False).filter(F.col("is_survivor")).select("leadNumber", *columns)


def _numbered_inserts(spark, base, *columns):
    """:func:`_inserts` with their ``lead_id``, in the order of lead numbers."""
    feed, parties, groups, existing = _tables(spark, base)
    keys = _keys(parties, groups, existing)
    return numbered_inserts(feed, keys, list(columns), _hot(spark, base, keys))


def lead_import(spark: SparkSession, base: str, refresh_snapshots: bool = False) -> DataFrame:
    """Run the full import into a fresh folder; outcome and lead_id per feed row.

    Lookup snapshots are kept per input folder and clock under the staging
    area, so later runs over the same tables reuse them.
    """
    from feedgate.plans.lookup_queries import snapshot_folder

    feed, parties, groups, existing = _tables(spark, base)
    result = run_lead_import(spark, feed, parties, groups, existing, new_path(spark, "lead-import"),
                             snapshot_dir=snapshot_folder(spark, base, "lead-import"),
                             refresh_snapshots=refresh_snapshots)
    return result.outcomes


def lead_import_report(spark, base):
    """Feed rows per outcome of the full import, all nine outcomes present."""
    return lead_report(_classified(spark, base))


def import_report_by_file(spark, base):
    """Outcome counts per source file, classified once over the whole feed."""
    return _classified_columns(spark, base, "feed_file").groupBy("feed_file", "outcome").agg(F.count(F.lit(1)).alias("n"))


def lead_targets_leads(spark, base):
    """Parent rows loaded into the leads target."""
    return lead_rows(_numbered_inserts(spark, base, *LEAD_FIELDS))


def lead_targets_resources(spark, base):
    """Child rows loaded into lead_resources: the contact of each lead."""
    return lead_resource_rows(_numbered_inserts(spark, base, *RESOURCE_FIELDS))


def lead_targets_items(spark, base):
    """Child rows loaded into lead_items: the product group of each lead."""
    return lead_item_rows(_numbered_inserts(spark, base, *ITEM_FIELDS))


def feed_typed_scan(spark, base):
    """The feed under its 13-column typed schema; a malformed row keeps only
    its location and raw text in ``_corrupt_record``."""
    from feedgate.functions.typing import corrupt_record_text

    typed = type_feed(read_table(spark, base, "lead_feed"), LEAD_FEED)
    bad = F.col(MALFORMED)
    return typed.select(
        "feed_file", "line_no",
        *[F.when(~bad, F.col(n)).alias(n) for n in LEAD_FEED.names],
        F.when(bad, corrupt_record_text(LEAD_FEED)).alias("_corrupt_record"),
    )


def feed_malformed_rows(spark, base):
    """Format quarantine: malformed rows with their fields as received."""
    typed = type_feed(read_table(spark, base, "lead_feed"), LEAD_FEED)
    return typed.filter(F.col(MALFORMED)).select(
        "feed_file", "line_no", *raw_text(LEAD_FEED), F.lit("malformed").alias("reason")
    )


def _well_formed(spark, base):
    return type_feed(read_table(spark, base, "lead_feed"), LEAD_FEED).filter(~F.col(MALFORMED))


def feed_missing_required(spark, base):
    """Well-formed rows missing at least one required field."""
    req = ["leadNumber", "customerId", "primaryContactId", "leadName", "PartyUsageCode"]
    cond = F.lit(False)
    for c in req:
        cond = cond | F.col(c).isNull()
    return _well_formed(spark, base).filter(cond).select("feed_file", "line_no", *req)


def feed_complete_rows(spark, base):
    """Well-formed rows with every field needed for acceptance, typed."""
    need = ["leadNumber", "customerId", "primaryContactId", "leadName", "PartyUsageCode", "productGroupId"]
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return _well_formed(spark, base).filter(cond).select("feed_file", "line_no", *LEAD_FEED.names)


def feed_missing_product(spark, base):
    """Well-formed rows with required fields but no product group."""
    req = ["leadNumber", "customerId", "primaryContactId", "leadName", "PartyUsageCode"]
    cond = F.col("productGroupId").isNull()
    for c in req:
        cond = cond & F.col(c).isNotNull()
    return _well_formed(spark, base).filter(cond).select("feed_file", "line_no", "leadNumber")


def invalid_quarantine(spark, base):
    """Rows missing required fields or failing a key check, fields as received."""
    rows, _, _ = _checked(spark, base)
    reason = F.coalesce(F.when(F.col("early") == "missing_required", F.col("early")), F.col("fk_reason"))
    rejected = rows.withColumn("outcome", reason).filter(F.col("outcome").isNotNull())
    return quarantine_rows(rejected)


def fk_cascade_reasons(spark, base):
    """First failing key check per complete row, or null."""
    rows, _, _ = _checked(spark, base)
    return rows.filter(F.col("early").isNull()).select(
        "feed_file", "line_no", "leadNumber", F.col("fk_reason").alias("reason"))


def customer_fk_valid(spark, base):
    """Complete rows whose customer is an active, recent party."""
    rows, _, _ = _checked(spark, base)
    return rows.filter(F.col("early").isNull() & F.col("customer_ok")).select(
        "feed_file", "line_no", "leadNumber", "customerId")


def customer_fk_orphans(spark, base):
    """Complete rows whose customer is not an active, recent party."""
    rows, _, _ = _checked(spark, base)
    return rows.filter(F.col("fk_reason") == "unknown_customer").select(
        "feed_file", "line_no", "leadNumber", "customerId")


def contact_fk_orphans(spark, base):
    """Rows past the customer check whose contact is not a valid party."""
    rows, _, _ = _checked(spark, base)
    return rows.filter(F.col("fk_reason") == "unknown_contact").select(
        "feed_file", "line_no", "leadNumber", "primaryContactId")


def product_fk_orphans(spark, base):
    """Rows past both party checks whose product group has no US row."""
    rows, _, _ = _checked(spark, base)
    return rows.filter(F.col("fk_reason") == "unknown_product").select(
        "feed_file", "line_no", "leadNumber", "productGroupId")


def orphan_key_counts(spark, base):
    """Rejected rows per failing key value and check."""
    rows, _, _ = _checked(spark, base)
    key = (F.when(F.col("fk_reason") == "unknown_customer", F.col("customerId"))
           .when(F.col("fk_reason") == "unknown_contact", F.col("primaryContactId"))
           .otherwise(F.col("productGroupId")))
    return (rows.filter(F.col("fk_reason").isNotNull())
            .groupBy(F.col("fk_reason").alias("outcome"), key.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n")))


def lookup_window_misses(spark, base):
    """Party-check rejects whose party exists but is inactive or too old."""
    rows, _, hot = _checked(spark, base)
    parties = read_table(spark, base, "parties").select("party_id", "status", "creation_date")
    failing = rows.filter(F.col("fk_reason").isin("unknown_customer", "unknown_contact"))
    key = F.when(F.col("fk_reason") == "unknown_customer", F.col("customerId")).otherwise(F.col("primaryContactId"))
    hot_keys = sorted(set(hot.get("customerId", [])) | set(hot.get("primaryContactId", [])))
    joined = lookup_join(failing, key, parties, "party_id", hot=hot_keys, small=fits_broadcast(parties))
    return joined.filter(F.col("__rk").isNotNull()).select(
        "feed_file", "line_no", F.col("fk_reason").alias("outcome"),
        F.col("__rk").alias("party_id"), "status", "creation_date")


def insert_update_split(spark, base):
    """Rows past every key check: update of a recent existing lead, or insert."""
    rows, _ = _split(spark, base)
    passed = rows.filter(F.col("early").isNull() & F.col("fk_reason").isNull())
    return passed.select(
        "feed_file", "line_no", "leadNumber",
        F.when(F.col("is_existing"), "update").otherwise("insert").alias("split"))


def insert_dedup(spark, base):
    """The surviving insert candidate of each lead number."""
    return _inserts(spark, base, "feed_file", "line_no")


def duplicate_inserts(spark, base):
    """Every insert candidate except the survivor of its lead number."""
    return _classified_columns(spark, base, "feed_file", "line_no", rejects=False).filter(F.col("outcome") == "duplicate").select("feed_file", "line_no", "leadNumber")


def _performance():
    return (F.col("BudgetAmount").cast("bigint") - F.col("dealSize").cast("bigint"))


def deal_performance(spark, base):
    """Budget minus deal size of each insert candidate, before de-duplication."""
    rows = _split_passed(spark, base)
    cands = rows.filter(F.col("outcome") == CANDIDATE)
    return cands.select("feed_file", "line_no", "leadNumber", _performance().alias("deal_performance"))


def performance_buckets(spark, base):
    """Insert candidates budgeted above, at or below their deal size."""
    rows = _split_passed(spark, base)
    perf = _performance()
    bucket = F.when(perf > 0, "outperformed").when(perf == 0, "met").when(perf < 0, "underperformed")
    cands = rows.filter(F.col("outcome") == CANDIDATE).withColumn("bucket", bucket)
    return outcome_counts(cands, ["outperformed", "met", "underperformed"], "bucket", name="bucket")


def deal_totals(spark, base):
    """Total deal size and budget over the inserted leads."""
    ins = _inserts(spark, base, "dealSize", "BudgetAmount")
    return ins.agg(F.sum(F.col("dealSize").cast("bigint")).alias("total_deal"),
                   F.sum(F.col("BudgetAmount").cast("bigint")).alias("total_budget"))


def customer_lead_summary(spark, base):
    """Inserted leads, total deal size and budget per customer."""
    ins = _inserts(spark, base, "customerId", "dealSize", "BudgetAmount")
    return ins.groupBy(F.col("customerId").alias("CUSTOMER_ID")).agg(
        F.count(F.lit(1)).alias("n_leads"),
        F.sum(F.col("dealSize").cast("bigint")).alias("total_deal"),
        F.sum(F.col("BudgetAmount").cast("bigint")).alias("total_budget"))


def reject_sample(spark, base):
    """The first 20 rows of each reject reason by file and line."""
    rows = _classified_columns(spark, base, "feed_file", "line_no").filter(F.col("outcome").isin(*REJECT_REASONS))
    picked = first_rows_per_group(rows, "outcome", [F.col("feed_file").asc(), F.col("line_no").asc()], 20)
    return picked.select(F.col("outcome").alias("reason"), F.col("rank").cast("int"),
                         "feed_file", "line_no", "leadNumber")


def stale_lead_reinserts(spark, base):
    """Inserted leads whose number exists in the target but is too old to count."""
    existing = read_table(spark, base, "existing_leads")
    stale = existing.filter(~DEFAULT_CLOCK.recent("creation_date")).select(
        F.col("lead_number"), F.col("lead_id").alias("existing_lead_id"),
        F.col("creation_date").alias("existing_created"))
    ins = _numbered_inserts(spark, base)
    return ins.join(stale, ins["leadNumber"] == stale["lead_number"], "inner").select(
        "leadNumber", "lead_id", "existing_lead_id", "existing_created")


def leads_upsert_merge(spark, base, target_dir: str | None = None):
    """The leads target after one import: recent existing leads updated from
    the feed's winning update row, new leads appended."""
    from feedgate.plans.upsert import merge_leads

    store = TableStore(spark, target_dir or new_path(spark, "leads-merged"))
    classified = stage(merged_rows(_numbered(spark, base)), "lead-classified")
    leads = merge_leads(store, files_of(read_table(spark, base, "existing_leads")), classified, DEFAULT_CLOCK.recent("creation_date"))
    store.publish({"leads": leads})
    return store.read("leads")


def lead_import_incremental(spark, base, state_dir: str | None = None):
    """Files imported in arrival order, each seeing the leads inserted by earlier
    ones and de-duplicated within itself. With the ``state_dir`` of an earlier
    run, only files that it did not commit are imported."""
    from feedgate.plans.incremental import run_incremental_import

    return run_incremental_import(spark, *_tables(spark, base), state_dir or new_path(spark, "lead-import-by-file"))


def quarantine_sink_modes(spark, base):
    """Write the quarantines in their three modes and read back what they hold.

    The first write of the format quarantine refuses an existing folder, a
    rerun replaces it, and the invalid quarantine gets the missing-field
    rejects first and the key-check rejects appended by the later stage.
    Returns rows per quarantine and reason, and whether the repeated first
    write was refused.
    """
    from pyspark.errors import AnalysisException

    from feedgate.operators.sinks import csv_sink_append, csv_sink_create, csv_sink_overwrite

    out = new_path(spark, "quarantine-modes")
    rows, _, _ = _checked(spark, base)
    per_row = stage(rows.withColumn("outcome", F.coalesce("early", "fk_reason")), "lead-key-checked")
    fmt = quarantine_rows(per_row.filter(F.col("outcome") == "malformed"))
    csv_sink_create(fmt, f"{out}/format")
    try:
        csv_sink_create(fmt, f"{out}/format")
        refused = False
    except AnalysisException:
        refused = True
    csv_sink_overwrite(fmt, f"{out}/format")
    csv_sink_overwrite(quarantine_rows(per_row.filter(F.col("outcome") == "missing_required")), f"{out}/invalid")
    csv_sink_append(quarantine_rows(per_row.filter(F.col("fk_reason").isNotNull())), f"{out}/invalid")
    read = lambda q: (spark.read.option("header", True).csv(f"{out}/{q}")
                      .groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
                      .withColumn("quarantine", F.lit(q)))
    return (read("format").unionByName(read("invalid"))
            .withColumn("repeat_create_refused", F.lit(refused))
            .select("quarantine", "reason", "n", "repeat_create_refused"))


def target_load_retry(spark, base):
    """Load the three targets of one run twice (a retry after a failure) into
    file targets and report committed rows per target: no doubles."""
    from feedgate.plans.targets import load_targets_to_files, read_committed

    fields = dict.fromkeys([*LEAD_FIELDS, *RESOURCE_FIELDS, *ITEM_FIELDS])
    ins = stage(_numbered(spark, base).filter(F.col("is_survivor")).select("lead_id", "leadNumber", *fields), "inserted-leads")
    targets = {"leads": lead_rows(ins), "lead_resources": lead_resource_rows(ins), "lead_items": lead_item_rows(ins)}
    out = new_path(spark, "target-load")
    targets["leads"].write.mode("overwrite").parquet(f"{out}/leads/run_id=run1")
    load_targets_to_files(spark, out, "run1", targets)
    load_targets_to_files(spark, out, "run1", targets)
    parts = [read_committed(spark, out, t).agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.count_distinct("LEAD_ID").alias("n_leads"))
             .withColumn("target", F.lit(t)) for t in ("leads", "lead_resources", "lead_items")]
    res = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return res.select("target", "n_rows", "n_leads")


REJECTED = ("malformed", "missing_required", "unknown_customer", "unknown_contact", "unknown_product")


def feed_file_quality(spark, base):
    """Per lead file: rows, rows refused, rows inserted, the refused share and
    the most frequent refusal reason (ties to the least name) - which source
    files send bad data."""
    per = import_report_by_file(spark, base)
    refused = F.col("outcome").isin(*REJECTED)
    out = per.groupBy("feed_file").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(refused, F.col("n")).otherwise(0)).cast("bigint").alias("n_refused"),
        F.sum(F.when(F.col("outcome") == "insert", F.col("n")).otherwise(0)).cast("bigint").alias("n_inserted"),
        F.min(F.when(refused, F.struct((-F.col("n")).alias("neg"), F.col("outcome").alias("r")))).alias("top"),
    )
    return out.select("feed_file", "n_rows", "n_refused", "n_inserted",
                      (F.col("n_refused") / F.col("n_rows")).cast("double").alias("refused_share"),
                      F.col("top.r").alias("top_reason"))


def update_conflicts(spark, base):
    """Lead numbers whose update rows disagree: more than one distinct version
    of the fields an update writes. The merge applies the least row; these
    are the numbers an operator should review."""
    from feedgate.plans.upsert import UPDATED

    rows = _split_passed(spark, base)
    upd = rows.filter(F.col("outcome") == "update")
    version = F.struct(*[F.col(src) for _, src in UPDATED])
    from feedgate.plans.lead_import import survivor_order

    return (upd.groupBy("leadNumber")
            .agg(F.count(F.lit(1)).alias("n_update_rows"),
                 F.count_distinct(version).alias("n_versions"),
                 F.min(survivor_order(F.lit(0))).alias("w"))
            .filter(F.col("n_versions") >= 2)
            .select("leadNumber", "n_update_rows", "n_versions",
                    F.col("w.f").alias("winning_file"), F.col("w.l").alias("winning_line")))
