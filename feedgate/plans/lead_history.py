"""Every state in which a lead was sent, with the time for which it held.

The history is a table of versions. Files that arrive later can only end a
lead's open version and add new ones, so closed versions are written once and
open ones lie in files of their own; an extension writes only those that hold a
lead it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK
from feedgate.functions.ordering import nulls_last_struct
from feedgate.functions.typing import LEAD_FEED
from feedgate.operators.lookup import KeySet
from feedgate.plans.lead_import import SURVIVOR_FIELDS, LeadKeySets, check_keys, lead_hot_keys, screen_leads
from feedgate.plans.lookups import party_keys, product_group_keys
from feedgate.sources.staging import new_path, stage
from feedgate.sources.store import Files, TableStore, extend, split_touched, with_file
from feedgate.sources.tables import read_feed, read_table

COLUMNS = ["leadNumber", "version", "valid_from", "valid_to", *SURVIVOR_FIELDS]


def sent_states(valid: DataFrame) -> DataFrame:
    """One row per lead number and arrival: of the last file, the least row in the de-duplication order.

    Both steps are partially aggregated, so a lead that is sent over and over fills no task.
    """
    fields = F.struct(*SURVIVOR_FIELDS).alias("fields")
    per_file = valid.groupBy("leadNumber", "received_at", "feed_file").agg(F.min(F.struct(nulls_last_struct(SURVIVOR_FIELDS).alias("order"), "line_no", fields)).alias("least"))
    last = per_file.groupBy("leadNumber", "received_at").agg(F.max(F.struct("feed_file", F.col("least.fields").alias("fields"))).alias("last"))
    return last.select("leadNumber", F.col("received_at").alias("valid_from"), "last.fields")


def extend_history(store: TableStore, valid: DataFrame) -> None:
    """Add ``valid`` feed rows that arrived after all earlier ones to the history in ``store``.

    Rows that arrived before the last extension's end are known already and have no effect.
    """
    before = store.version()
    until = before.notes.get("until")
    if until is not None:
        valid = valid.where(F.unix_micros("received_at") > until)
    sent = stage(sent_states(valid).withColumn("version", F.lit(None).cast("int")), "sent-states")
    newest = sent.agg(F.max(F.unix_micros("valid_from"))).first()[0]
    if newest is None and before.number:
        return
    held = before.tables.get("open", Files(sent.schema, ()))
    touched, same = split_touched(held, with_file(store.open(held)).join(sent.select("leadNumber"), "leadNumber", "left_semi")) if held.paths else (held, held)

    states = store.open(touched).select(sent.columns).union(sent)
    in_order = Window.partitionBy("leadNumber").orderBy("valid_from")
    opened = states.withColumn("previous", F.lag("fields").over(in_order)).where(F.col("previous").isNull() | ~F.col("fields").eqNullSafe(F.col("previous")))
    first = F.coalesce(F.first("version").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(1))
    versions = opened.select("leadNumber", "valid_from", "fields", (first + F.row_number().over(in_order) - 1).cast("int").alias("version"), F.lead("valid_from").over(in_order).alias("valid_to"))
    versions = stage(versions, "versions")
    ended = store.write(versions.where("valid_to IS NOT NULL"), "closed")
    current = store.write(versions.where("valid_to IS NULL").select(sent.columns).repartitionByRange("leadNumber"), "open")
    store.publish({"closed": extend(before.tables.get("closed"), ended), "open": extend(same, current)}, {"until": newest})


def read_history(store: TableStore) -> DataFrame:
    """All versions of all leads; the open one of each has no ``valid_to``."""
    rows = store.read("closed").unionByName(store.read("open"), allowMissingColumns=True)
    return rows.select("*", "fields.*").select(COLUMNS)


def lead_version_history(spark: SparkSession, base: str, target_dir: str | None = None) -> DataFrame:
    """The history of all leads whose rows are complete and pass every key check."""
    parties, groups = read_table(spark, base, "parties"), read_table(spark, base, "product_groups")
    keys = LeadKeySets(KeySet(party_keys(parties, DEFAULT_CLOCK), parties.count()), KeySet(product_group_keys(groups), groups.count()), KeySet(groups.limit(0)))
    hot = lead_hot_keys(read_table(spark, base, "lead_feed"), [c for c in keys.shuffled_lookups() if c != "leadNumber"])
    rows = check_keys(screen_leads(read_feed(spark, base, "lead_feed")), keys, hot)
    store = TableStore(spark, target_dir or new_path(spark, "lead-history"))
    extend_history(store, rows.where(F.col("early").isNull() & F.col("fk_reason").isNull()).select("feed_file", "line_no", "received_at", *LEAD_FEED.names))
    return read_history(store)
