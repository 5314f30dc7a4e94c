"""Merging an import into the leads target.

Existing leads created inside the recency window are updated from the
winning update row of their lead number (the least row in the
de-duplication order); new leads are appended after the largest existing
``lead_id``. Only files that hold an updated lead are written again. Ids rise with
time and files keep to ranges of ids, so these are few, and all other files are
shared with the version before (:mod:`feedgate.sources.store`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.config import FULL_IMPORT_AUDIT, Audit, instant
from feedgate.operators.attach import broadcast_if_small
from feedgate.plans.lead_import import survivor_order
from feedgate.sources.staging import stage
from feedgate.sources.store import Files, TableStore, extend, split_touched, with_file

UPDATED = [
    ("customer_id", "customerId"),
    ("primary_contact_id", "primaryContactId"),
    ("lead_name", "leadName"),
    ("deal_size", "dealSize"),
    ("city", "city"),
    ("state", "state"),
    ("budget_amount", "BudgetAmount"),
]
TARGET_COLUMNS = ["lead_id", "lead_number", "customer_id", "primary_contact_id", "lead_name",
                  "deal_size", "city", "state", "budget_amount", "creation_date",
                  "last_update_date", "created_by", "last_updated_by"]


def update_winners(classified: DataFrame) -> DataFrame:
    """(__number, __values): what the winning update row of each existing lead number writes."""
    updates = classified.filter((F.col("outcome") == "update") & F.col("is_existing"))
    values = F.struct(*[F.col(src).alias(dst) for dst, src in UPDATED])
    least = F.min(F.struct(survivor_order(F.lit(0)).alias("order"), values.alias("values"))).alias("least")
    return updates.groupBy(F.col("leadNumber").alias("__number")).agg(least).select("__number", F.col("least.values").alias("__values"))


def with_updates(leads: DataFrame, winners: DataFrame, live: Column, audit: Audit = FULL_IMPORT_AUDIT, marks: dict[str, Column] | None = None) -> DataFrame:
    """``leads`` with what ``winners`` write to the rows that ``live`` picks; ``marks`` are further columns set in them."""
    hit = F.col("__number").isNotNull()
    written = {dst: F.col(f"__values.{dst}") for dst, _ in UPDATED} | {"last_update_date": instant(audit.at), "last_updated_by": F.lit(audit.user)} | (marks or {})
    joined = leads.join(winners, (F.col("lead_number") == F.col("__number")) & live, "left")
    return joined.select(*[F.when(hit, written[c]).otherwise(F.col(c)).alias(c) if c in written else F.col(c) for c in leads.columns])


def new_leads(inserts: DataFrame, columns: list[str], top: int, audit: Audit = FULL_IMPORT_AUDIT, marks: dict[str, Column] | None = None) -> DataFrame:
    """The target's rows for inserted feed rows, with ids after ``top``."""
    at = instant(audit.at)
    new = {"lead_id": F.col("lead_id") + top, "lead_number": F.col("leadNumber"), **{dst: F.col(src) for dst, src in UPDATED},
           "creation_date": at, "last_update_date": at, "created_by": F.lit(audit.user), "last_updated_by": F.lit(audit.user), **(marks or {})}
    return inserts.select(*[new[c].alias(c) for c in columns])


def merge_leads(store: TableStore, held: Files, classified: DataFrame, live: Column, audit: Audit = FULL_IMPORT_AUDIT,
                marks: dict[str, tuple[Column, Column]] | None = None) -> Files:
    """The files of the leads target ``held`` after one import; they still have to be published.

    ``classified`` is an import's staged result with ``lead_id`` from 1. ``live`` tells which leads
    updates may overwrite. ``marks`` maps further columns of the target to their values in
    updated and in inserted leads.
    """
    marks = marks or {}
    winners = broadcast_if_small(stage(update_winners(classified), "lead-updates"))
    named = (F.col("lead_number") == F.col("__number")) & live
    changed, same = split_touched(held, with_file(store.open(held)).join(winners.select("__number"), named, "left_semi"))
    updated = with_updates(store.open(changed), winners, live, audit, {c: m[0] for c, m in marks.items()})
    top = store.open(held).agg(F.max("lead_id")).first()[0] or 0
    inserted = new_leads(classified.filter(F.col("is_survivor")), held.schema.names, top, audit, {c: m[1] for c, m in marks.items()})
    return extend(same, store.write(updated.union(inserted).repartitionByRange("lead_id"), "leads"))
