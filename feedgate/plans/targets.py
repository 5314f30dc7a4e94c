"""Retry-safe loading of the three lead targets.

Spark commits each partition of a write on its own, so a load that fails
half way leaves some rows behind and a blind retry doubles them. Both
loaders here make a run's load all-or-nothing and repeatable:

* files: each target gets the run's rows in its own ``run_id=<id>`` folder,
  written in overwrite mode (a retry replaces a partial attempt), and a
  commit marker is written only after all three targets; readers take only
  committed runs;
* database: each target is first written to a per-run staging table
  (overwritten on retry), then one transaction on a single connection
  moves all three staging tables into the targets, guarded by a load log
  so that a committed run is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.sources.staging import path_exists, write_completed


TARGET_ORDER = ("leads", "lead_resources", "lead_items")


def load_targets_to_files(spark: SparkSession, base: str, run_id: str, targets: dict[str, DataFrame]) -> None:
    """Write the targets of one run, parent first, then commit the run.

    A run that is already committed stays as it is, so a retry can only finish
    what an earlier attempt left undone.
    """
    b = base.rstrip("/")
    if write_completed(spark, f"{b}/_commits/run_id={run_id}"):
        return
    for name in TARGET_ORDER:
        if name in targets:
            targets[name].write.mode("overwrite").parquet(f"{b}/{name}/run_id={run_id}")
    spark.createDataFrame([(run_id,)], "run_id string").write.mode("overwrite").parquet(
        f"{b}/_commits/run_id={run_id}")


def read_committed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of a file target from committed runs only."""
    b = base.rstrip("/")
    rows = spark.read.parquet(f"{b}/{name}")
    if not path_exists(spark, f"{b}/_commits"):
        return rows.limit(0)
    committed = spark.read.parquet(f"{b}/_commits").select("run_id").distinct()
    return rows.join(committed, "run_id", "left_semi")


def load_targets_to_database(spark: SparkSession, url: str, run_id: str, targets: dict[str, DataFrame],
                             props: dict[str, str] | None = None, num_partitions: int = 10) -> None:
    """Stage each target per run, then move all of them in one transaction."""
    props = props or {}
    for name in TARGET_ORDER:
        (targets[name].write.format("jdbc").mode("overwrite").option("url", url)
         .option("dbtable", f"{name}_stage_{run_id}").option("numPartitions", str(num_partitions))
         .options(**props).save())
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        done = st.executeQuery(f"SELECT COUNT(*) FROM import_load_log WHERE run_id = '{run_id}'")
        done.next()
        if done.getLong(1) == 0:
            for name in TARGET_ORDER:
                st.executeUpdate(f"INSERT INTO {name} SELECT * FROM {name}_stage_{run_id}")
            st.executeUpdate(f"INSERT INTO import_load_log (run_id) VALUES ('{run_id}')")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
