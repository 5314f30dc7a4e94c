"""The leads target built up month by month, each state published as a version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, Clock
from feedgate.operators.attach import broadcast_if_small
from feedgate.operators.lookup import KeySet
from feedgate.plans.lead_import import LeadKeySets, classify_leads, merged_rows
from feedgate.plans.lookups import party_keys, product_group_keys
from feedgate.plans.upsert import merge_leads
from feedgate.sources.staging import new_path, stage
from feedgate.sources.store import Files, TableStore, extend, files_of
from feedgate.sources.tables import read_feed, read_table


def publish_months(
    spark: SparkSession, feed: DataFrame, parties: DataFrame, product_groups: DataFrame, existing_leads: DataFrame, target_dir: str,
    *, clock: Clock = DEFAULT_CLOCK, max_months: int | None = None,
) -> TableStore:
    """Merge the feed files that no version has yet into the leads target, month by month.

    Months follow the UTC time of arrival. Each version publishes the leads together with
    the list of feed files merged so far, so a run that was stopped goes on where it ended,
    and files that turn up after later months were published are merged once, in a
    version of their own. ``imported`` marks leads that this job added; ``change``
    (updated or inserted) and ``version`` tell a lead's last change. ``max_months`` ends a run early.
    """
    store = TableStore(spark, target_dir)
    by_month = feed.withColumn("__month", F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month"))
    merged = store.read("merged_files")
    if merged is not None:
        by_month = by_month.join(broadcast_if_small(merged), "feed_file", "left_anti").select(by_month.columns)
    months = [r[0] for r in by_month.select("__month").where("__month IS NOT NULL").distinct().orderBy("__month").collect()]
    people = KeySet(party_keys(parties, clock), parties.count())
    groups = KeySet(product_group_keys(product_groups), product_groups.count())
    marked = existing_leads.withColumns({"imported": F.lit(None).cast("boolean"), "change": F.lit(None).cast("string"), "version": F.lit(None).cast("int")})
    first = Files(marked.schema, files_of(existing_leads).paths)
    live = clock.recent("creation_date") | F.coalesce("imported", F.lit(False))
    for month in months[:max_months]:
        before = store.version()
        tables, number = before.tables, F.lit(before.number + 1)
        held = tables.get("leads", first)
        target = store.open(held)
        keys = LeadKeySets(people, groups, KeySet(target.where(live).select("lead_number").distinct(), target.count()))
        rows = by_month.where(F.col("__month") == F.lit(month)).drop("__month")
        classified = stage(merged_rows(classify_leads(rows, keys, start_id=1)), "month-classified")
        mark = {"imported": (F.col("imported"), F.lit(True)), "change": (F.lit("updated"), F.lit("inserted")), "version": (number, number)}
        leads = merge_leads(store, held, classified, live, marks=mark)
        files = store.write(rows.select("feed_file").distinct(), "merged_files")
        store.publish({"leads": leads, "merged_files": extend(tables.get("merged_files"), files)}, {"month": month.isoformat()})
    return store


def leads_monthly_publish(spark: SparkSession, base: str, target_dir: str | None = None) -> DataFrame:
    """Per published month: leads inserted, updated and held, with their total deal size and budget."""
    lookups = [read_table(spark, base, t) for t in ("parties", "product_groups", "existing_leads")]
    store = publish_months(spark, read_feed(spark, base, "lead_feed"), *lookups, target_dir or new_path(spark, "leads-by-month"))
    report = spark.createDataFrame([], "version int, month date, n_inserted bigint, n_updated bigint, n_leads bigint, total_deal bigint, total_budget bigint")
    total = lambda c: F.sum(F.col(c).cast("bigint"))
    for number in store.versions():
        version = store.version(number)
        count = lambda change: F.count_if((F.col("change") == change) & (F.col("version") == number))
        held = store.open(version.tables["leads"])
        report = report.union(held.agg(F.lit(number), F.first(F.lit(version.notes["month"]).cast("date")), count("inserted"), count("updated"), F.count(F.lit(1)), total("deal_size"), total("budget_amount")))
    return report
