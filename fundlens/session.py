"""Session helpers: recommended settings, table paths and scratch folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at
# runtime (broadcast only when a materialised side is measured small), splits
# skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply RECOMMENDED_CONF to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def table_path(base: str, name: str) -> str:
    """Path of a landed table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the landed Parquet table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context).
    Jobs that write tables, stream state or cut lineage place their output
    below it, so every executor sees the same files. A session with a local
    master runs on one machine, so when nothing is set there a fresh local
    folder is used; on a cluster an unset folder is an error.
    """
    found = _context_checkpoint_dir(spark) or spark.conf.get("spark.checkpoint.dir", None)
    if not found and _is_local(spark):
        found = tempfile.mkdtemp(prefix="fundlens-ckpt-")
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not _context_checkpoint_dir(spark):
        try:
            spark.sparkContext.setCheckpointDir(found)
        except Exception:
            pass
    return found.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/fundlens/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> str:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (YAML watchlists, block-wise overlap)
    need ``fundlens`` there. Installing the package on the executors does the
    same; this zips the package on the driver and hands it to ``addPyFile``,
    which distributes it to every executor. Shipped once per session.
    """
    import os
    import zipfile

    flag = "fundlens.shipped"
    shipped = spark.conf.get(flag, None)
    if shipped:
        return shipped
    root = os.path.dirname(os.path.abspath(__file__))
    target_dir = tempfile.mkdtemp(prefix="fundlens-package-")
    target = os.path.join(target_dir, "fundlens.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.join("fundlens", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(flag, target)
    return target
