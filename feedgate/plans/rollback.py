"""Undoing the import of lead files whose run failed.

Only lead numbers that a failed file names can change. For these, survivors and
winning updates are picked again among the rows of the other files. A lead that
no other file inserts is deleted; every other one gets the values it would
have had without the failed files, and keeps its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK
from feedgate.operators.attach import broadcast_if_small
from feedgate.plans.lead_import import CANDIDATE, LeadKeySets, classify_leads, lead_item_rows, lead_resource_rows, pick_survivors, typed_columns
from feedgate.plans.upsert import TARGET_COLUMNS, merge_leads, new_leads, update_winners, with_updates
from feedgate.sources.staging import new_path, stage
from feedgate.sources.store import Files, TableStore, extend, files_of, split_touched, with_file
from feedgate.sources.tables import read_feed, read_table
from feedgate.streaming.notices import decode_notices, dedup_notices, latest_feed_status


def import_into(store: TableStore, feed: DataFrame, parties: DataFrame, product_groups: DataFrame, existing_leads: DataFrame) -> DataFrame:
    """Import a feed into the leads target and its child tables, all in one commit; returns the classified rows."""
    keys = LeadKeySets.from_tables(parties, product_groups, existing_leads, DEFAULT_CLOCK)
    rows = stage(typed_columns(classify_leads(feed, keys, start_id=1)), "lead-classified")
    held = files_of(existing_leads)
    top = existing_leads.agg(F.max("lead_id")).first()[0] or 0
    inserts = rows.where("is_survivor").withColumn("lead_id", F.col("lead_id") + top)
    children = {"lead_resources": lead_resource_rows(inserts), "lead_items": lead_item_rows(inserts)}
    store.publish({"leads": merge_leads(store, held, rows, DEFAULT_CLOCK.recent("creation_date"))} | {name: store.write(df, name) for name, df in children.items()}, {"top": top})
    return rows


def roll_back(store: TableStore, rows: DataFrame, failed_files: DataFrame, existing_leads: DataFrame) -> DataFrame:
    """Take the import of ``failed_files`` out of ``store`` again; returns the leads that changed.

    ``rows`` and the store are those of :func:`import_into`, ``existing_leads`` the target before
    it. All tables change in one commit, and there is none if nothing changes, as when a
    rollback is repeated. Besides the target's columns the result has ``action``: deleted or restored.
    """
    version = store.version()
    leads, top = store.open(version.tables["leads"]), version.notes["top"]
    failed = broadcast_if_small(stage(failed_files.select("feed_file").distinct(), "failed-files"))
    named = rows.where(F.col("outcome").isin("insert", "duplicate", "update"))
    numbers = stage(named.join(failed, "feed_file", "left_semi").select("leadNumber").distinct(), "failed-numbers")
    left = stage(named.join(failed, "feed_file", "left_anti").join(broadcast_if_small(numbers), "leadNumber", "left_semi").select(named.columns), "other-files")

    again = left.drop("is_survivor", "lead_id").withColumn("outcome", F.when(F.col("outcome") != "update", CANDIDATE).otherwise(F.col("outcome")))
    given = rows.where("is_survivor").select("leadNumber", "lead_id")
    inserts = stage(pick_survivors(again, {}).where("is_survivor").join(given, "leadNumber"), "other-inserts")
    affected = lambda df: df.join(broadcast_if_small(numbers), F.col("lead_number") == F.col("leadNumber"), "left_semi")
    stored = with_updates(affected(existing_leads.select(TARGET_COLUMNS)), update_winners(left), DEFAULT_CLOCK.recent("creation_date"))
    after = stored.union(new_leads(inserts, TARGET_COLUMNS, top))

    before = affected(leads).select(F.col("lead_id").alias("id"), F.col("lead_number").alias("number"), F.struct(TARGET_COLUMNS).alias("before"))
    both = before.join(after.select("lead_id", F.struct(TARGET_COLUMNS).alias("after")), F.col("id") == F.col("lead_id"), "left")
    changed = both.where(~F.col("before").eqNullSafe(F.col("after")))
    rest = [F.col(f"after.{c}").alias(c) for c in TARGET_COLUMNS if c not in ("lead_id", "lead_number")]
    changed = stage(changed.select(F.col("id").alias("lead_id"), F.col("number").alias("lead_number"), F.when(F.col("after").isNull(), "deleted").otherwise("restored").alias("action"), *rest), "rolled-back")
    kept = inserts.withColumn("lead_id", F.col("lead_id") + top)
    children = {"lead_resources": lead_resource_rows(kept), "lead_items": lead_item_rows(kept)}
    if not changed.isEmpty():
        gone = changed.select("lead_id")
        tables = {"leads": _replace(store, version.tables["leads"], "lead_id", gone, changed.where("action = 'restored'").select(TARGET_COLUMNS), "leads")}
        for name, new in children.items():
            tables[name] = _replace(store, version.tables[name], "LEAD_ID", gone, new.join(gone, "lead_id", "left_semi").select(new.columns), name)
        store.publish(tables)
    return changed


def _replace(store: TableStore, held: Files, key: str, gone: DataFrame, new: DataFrame, table: str) -> Files:
    """``held`` with the rows of the ids ``gone`` taken out and ``new`` ones added; only files with such rows are written again."""
    gone = broadcast_if_small(gone.select(F.col("lead_id").alias("__gone")))
    found = F.col(key) == F.col("__gone")
    changed, same = split_touched(held, with_file(store.open(held)).join(gone, found, "left_semi"))
    return extend(same, store.write(store.open(changed).join(gone, found, "left_anti").union(new).repartitionByRange(key), table))


def failed_import_rollback(spark: SparkSession, base: str, target_dir: str | None = None) -> DataFrame:
    """Import the whole lead feed, then take out the files whose latest notice says that their run failed."""
    existing = read_table(spark, base, "existing_leads")
    store = TableStore(spark, target_dir or new_path(spark, "leads-with-failures"))
    rows = import_into(store, read_feed(spark, base, "lead_feed"), read_table(spark, base, "parties"), read_table(spark, base, "product_groups"), existing)
    status = latest_feed_status(decode_notices(dedup_notices(read_table(spark, base, "import_notices"))))
    changed = roll_back(store, rows, status.where("event = 'FAILED'").select(F.col("feed").alias("feed_file")), existing)
    return changed.select("lead_id", "lead_number", "action", *[c for c in TARGET_COLUMNS if c not in ("lead_id", "lead_number")])
