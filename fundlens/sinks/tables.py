"""Writing tables.

Appends report the rows written through an observed metric of the write
itself (no second scan). Refreshes replace whole partitions
(``partitionOverwriteMode=dynamic``), so repeating a refresh leaves the table
unchanged. Writes are rebalanced by the partition columns: adaptive
execution splits a hot partition over several tasks and merges small ones,
so a fund holding a third of the rows does not serialise the write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.session import checkpoint_dir


def _rebalanced(df: DataFrame, partition_cols) -> DataFrame:
    return df.hint("rebalance", *partition_cols) if partition_cols else df


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def append(df: DataFrame, path: str, partition_cols=(), fmt: str = "parquet") -> int:
    """Append ``df`` to the table at ``path``; returns the rows written.
    Nothing is written (not even an empty file) when ``df`` is empty."""
    if _is_empty(df):
        return 0
    obs = Observation(f"append-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = _rebalanced(observed, partition_cols).write.mode("append").format(fmt)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)
    return int(obs.get.get("rows", 0) or 0)


def overwrite_partitions(df: DataFrame, path: str, partition_cols, fmt: str = "parquet") -> int:
    """Replace exactly the partitions present in ``df``; others are kept.
    Returns the rows written; an empty ``df`` changes nothing."""
    if _is_empty(df):
        return 0
    obs = Observation(f"refresh-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (_rebalanced(observed, partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))
    return int(obs.get.get("rows", 0) or 0)


def append_by_target(df: DataFrame, folder: str, targets: tuple[str, ...], partition_cols=()) -> dict[str, int]:
    """Append each row of ``df`` to the table that its column ``target`` names, at
    ``folder``/target=<name>, in one pass. Returns the rows written to each table.
    ``folder`` itself reads as all its tables together."""
    obs = Observation(f"targets-{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, *[F.count(F.when(F.col("target") == t, 1)).alias(t) for t in targets])
    partitions = ("target", *partition_cols)
    _rebalanced(counted, partitions).write.mode("append").partitionBy(*partitions).parquet(folder)
    return {t: int(obs.get[t]) for t in targets}


def check_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` projected to ``schema`` after checking that every column is
    present with exactly the declared type; raises ValueError otherwise.
    (Casting silently would truncate 1.5 to 1 or fill missing columns.)"""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def staged(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Materialise ``df`` in a fresh staging folder below the checkpoint folder
    and read it back, cutting lineage: needed before overwriting partitions
    of a table the result was read from."""
    path = f"{checkpoint_dir(spark)}/fundlens-staging/{label}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
