"""Durable results on shared storage.

Tables are written as versions: every write goes to a new folder
``<table>/v<millis>-<random>`` and becomes visible only when Spark's job commit has
written its ``_SUCCESS`` marker. Readers take the newest committed version, so an
overwrite is atomic (a run stopped midway leaves the previous table as it was, and a
rerun simply commits a newer version) and a table can be rebuilt from its own previous
version without reading and writing the same files.

Working folders come from the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for reliable checkpoints. Failing that, it is the
checkpoint directory set on the context. Only a local session without either gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"
# Private working folders of local sessions started without spark.checkpoint.dir.
_LOCAL_WORKSPACES: dict[str, str] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any file system Spark reads."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def workspace(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir`` (also set as the checkpoint
    directory). A local session without one gets a fresh temporary folder."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not path:
        path = _LOCAL_WORKSPACES.get(sc.applicationId)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="cohortspark-")
        _LOCAL_WORKSPACES[sc.applicationId] = path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{kind}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _committed_versions(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v"):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), SUCCESS)):
                out.append(name)
    return sorted(out)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new committed version of the table at ``path``; return it."""
    version = f"{path.rstrip('/')}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def has_table(spark: SparkSession, path: str) -> bool:
    return bool(_committed_versions(spark, path))


def _read(spark: SparkSession, version: str, schema: str | None) -> DataFrame:
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(version)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    versions = _committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed table at {path}")
    return _read(spark, f"{path.rstrip('/')}/{versions[-1]}", schema)


def replace_table(df: DataFrame, path: str, schema: str | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and return the stored rows."""
    return _read(df.sparkSession, write_table(df, path, partition_by), schema)


def upsert_table(updates: DataFrame, path: str, keys: Sequence[str],
                 schema: str | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by ``keys``: rows with a delivered key
    are replaced, new keys inserted, others kept. Replaying the same updates is a no-op.

    Repeated deliveries of a key must be identical copies; one is kept.
    """
    spark = updates.sparkSession
    fresh = updates.dropDuplicates(list(keys))
    if has_table(spark, path):
        current = read_table(spark, path, schema)
        kept = current.join(fresh.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(fresh.select(*current.columns))
    else:
        merged = fresh
    return replace_table(merged, path, schema)


def replace_partitions(df: DataFrame, path: str, partition_col: str,
                       schema: str | None = None, values: Sequence | None = None) -> DataFrame:
    """Replace the rows of every ``partition_col`` value in ``values`` and keep the others;
    return the whole stored table. Without ``values``, those present in ``df`` are replaced,
    so a value for which ``df`` has no rows keeps its old ones.

    The result is written as a new committed version partitioned by ``partition_col``
    (earlier versions stay untouched), so the swap is atomic and rerunning it with the
    same ``df`` gives the same table.
    """
    spark = df.sparkSession
    if has_table(spark, path):
        current = read_table(spark, path, schema)
        if values is not None:
            kept = current.where(~F.coalesce(F.col(partition_col).isin(list(values)), F.lit(False)))
        else:
            kept = current.join(df.select(partition_col).distinct(), partition_col, "left_anti")
        merged = kept.unionByName(df.select(*current.columns))
    else:
        merged = df
    return _read(spark, write_table(merged, path, partition_by=[partition_col]), schema)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and return a frame that
    reads the stored rows (lineage cut, identical rows on every use)."""
    if is_stored(df):
        return df
    workspace(df.sparkSession)
    out = df.checkpoint(eager=True)
    out._cohortspark_stored = True
    return out


def is_stored(df: DataFrame) -> bool:
    """Whether ``df`` is a frame returned by :func:`materialize` (reading stored rows)."""
    return bool(getattr(df, "_cohortspark_stored", False))
