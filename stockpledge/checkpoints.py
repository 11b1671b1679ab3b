"""Cutting lineage and choosing where jobs write, on storage the cluster shares.

Iterative jobs cut their lineage with a reliable checkpoint in the folder the
cluster names as its checkpoint directory (``spark.checkpoint.dir`` or the one
set on the SparkContext), so a lost executor never forces a recompute of
every earlier round. Tables written by jobs go under ``stockpledge.output_dir``
when it is set, otherwise under the session's warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "stockpledge.output_dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; adopts ``spark.checkpoint.dir`` or a warehouse subfolder if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = output_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a fresh lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, table: str) -> str:
    return f"{output_root(spark)}/stockpledge/{table}"
