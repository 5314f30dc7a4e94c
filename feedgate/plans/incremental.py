"""Importing lead files in arrival order, resumable after a stop.

Files are ordered by arrival (``received_at``, then name). When files turn up,
their rows are stored once, in a folder for each file, and the files are
numbered after all earlier ones. An import then takes the next file, or as many small ones as
make up a commit's worth of rows, and reads their folders alone.

The rows are classified exactly as the full import classifies a feed, except
that lead numbers inserted by earlier commits count as existing, a lead number
first inserted by an earlier file of the same commit is an update in later
files, and de-duplication happens within each file. New ``lead_id`` values
continue after the last one given. It therefore makes no difference which files share
a commit.

A commit publishes the outcomes, the rows of the three targets, the last file
imported and the last id given as one version (:mod:`feedgate.sources.store`). A
stopped run resumes at the first file that no version has, never imports a file
twice, and readers never see half of a commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import DEFAULT_CLOCK, FULL_IMPORT_AUDIT, Audit, Clock
from feedgate.operators.attach import broadcast_if_small
from feedgate.operators.lookup import KeySet
from feedgate.operators.numbering import number_rows
from feedgate.operators.partitioning import spread_small_input
from feedgate.plans.lead_import import LeadKeySets, classify_leads, lead_item_rows, lead_resource_rows, lead_rows, outcome_rows, typed_columns
from feedgate.plans.lookups import existing_lead_keys, party_keys, product_group_keys
from feedgate.sources.staging import stage
from feedgate.sources.store import TableStore, extend

#: Rows that a commit takes on at least before it ends with the current file.
ROWS_PER_COMMIT = 1_000_000
#: Every commit reads all lookup keys again, so it takes on at least one row for this many of them.
KEYS_PER_ROW = 4
#: Files that one commit looks at; more never share it.
FILES_PER_COMMIT = 10_000


class ArrivedFiles:
    """Lead files in order of arrival, each stored in a folder of its own under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.store = spark, root, TableStore(spark, root)

    def add(self, feed: DataFrame) -> None:
        """Store the rows of all files of ``feed`` that are not known yet."""
        files = feed.groupBy("feed_file").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_rows"))
        before = self.store.version()
        known = before.tables.get("files")
        if known is not None:
            files = files.join(self.store.open(known).select("feed_file"), "feed_file", "left_anti")
        fresh = stage(files, "new-files")
        n = fresh.count()
        if not n:
            return
        stored = before.notes.get("n_files", 0)
        fresh = stage(number_rows(fresh, [F.col("received_at").asc(), F.col("feed_file").asc()], "file_no", start=stored + 1), "numbered-files")
        rows = feed.join(broadcast_if_small(fresh.select("feed_file", "file_no")), "feed_file").select(*feed.columns, "file_no")
        by_file = rows.repartitionByRange("file_no", "line_no").write.partitionBy("file_no")
        by_file.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{self.root}/rows")
        self.store.publish({"files": extend(known, self.store.write(fresh, "files"))}, {"n_files": stored + n})

    def after(self, last: int, rows: int) -> list[int]:
        """The numbers of the files that follow file ``last``: one, or more while they have at most ``rows`` rows together."""
        files = self.store.read("files")
        ahead = [] if files is None else files.where(F.col("file_no") > last).orderBy("file_no").select("file_no", "n_rows").limit(FILES_PER_COMMIT).collect()
        taken, total = [], 0
        for r in ahead:
            total += r["n_rows"]
            if taken and total > rows:
                break
            taken.append(r["file_no"])
        return taken

    def read(self, numbers: list[int], columns: DataFrame) -> DataFrame:
        """The rows of some files, read from their folders alone, with the schema of ``columns``."""
        return spread_small_input(self.spark.read.schema(columns.schema).parquet(*[f"{self.root}/rows/file_no={n}" for n in numbers]))


def run_incremental_import(
    spark: SparkSession,
    feed: DataFrame,
    parties: DataFrame,
    product_groups: DataFrame,
    existing_leads: DataFrame,
    state_dir: str,
    *,
    rows_per_commit: int | None = None,
    max_commits: int | None = None,
    clock: Clock = DEFAULT_CLOCK,
    audit: Audit = FULL_IMPORT_AUDIT,
) -> DataFrame:
    """Import the files that ``state_dir`` has not committed yet; returns the outcomes of all committed ones.

    By default a commit grows with the lookups that it has to read, so the time for all
    commits stays in proportion to the tables. ``rows_per_commit`` of 0 commits every file by itself;
    ``max_commits`` ends a run early.
    """
    arrived = ArrivedFiles(spark, f"{state_dir.rstrip('/')}/feed")
    arrived.add(feed)
    store = imported_tables(spark, state_dir)
    people = KeySet(party_keys(parties, clock), parties.count())
    groups = KeySet(product_group_keys(product_groups), product_groups.count())
    recent, n_existing = existing_lead_keys(existing_leads, clock), existing_leads.count()
    in_order = F.struct("received_at", "feed_file")
    commits = 0
    while max_commits is None or commits < max_commits:
        before = store.version()
        last_id = before.notes.get("last_id", 0)
        n_keys = people.max_rows + groups.max_rows + n_existing + last_id
        files = arrived.after(before.notes.get("last_file", 0), max(ROWS_PER_COMMIT, n_keys // KEYS_PER_ROW) if rows_per_commit is None else rows_per_commit)
        if not files:
            break
        known = KeySet(recent, n_existing)
        if last_id:
            given = store.open(before.tables["leads"]).select(F.col("LEAD_NUMBER").alias("lead_number"))
            known = KeySet(recent.union(given).distinct(), n_existing + last_id)
        classified = classify_leads(arrived.read(files, feed), LeadKeySets(people, groups, known), file_rank=in_order, start_id=last_id + 1)
        rows = stage(typed_columns(classified), "files-classified")
        inserts = rows.filter(F.col("is_survivor"))
        made = {"outcomes": outcome_rows(rows), "leads": lead_rows(inserts, audit), "lead_resources": lead_resource_rows(inserts, audit), "lead_items": lead_item_rows(inserts, audit)}
        tables = {name: extend(before.tables.get(name), store.write(df, name)) for name, df in made.items()}
        store.publish(tables, {"last_file": files[-1], "last_id": last_id + inserts.count()})
        commits += 1
    outcomes = store.read("outcomes")
    return outcome_rows(feed.limit(0).withColumns({"outcome": F.lit(""), "lead_id": F.lit(0).cast("bigint")})) if outcomes is None else outcomes


def imported_tables(spark: SparkSession, state_dir: str) -> TableStore:
    """The committed ``outcomes``, ``leads``, ``lead_resources`` and ``lead_items`` of an incremental import."""
    return TableStore(spark, f"{state_dir.rstrip('/')}/targets")
