"""Where results are stored, and how lineage is cut.

Marts are Parquet tables under a warehouse root (see
``tidemark.sources.generations``).  Iterative and incremental jobs cut their lineage with
``DataFrame.checkpoint()`` into the cluster's shared checkpoint folder, so a
lost executor never forces a recomputation from the first iteration.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _located(spark: SparkSession, path: str):
    """A path and its file system, whatever kind it is of."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    location, files = _located(spark, path)
    return files.exists(location)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if there is no such folder."""
    location, files = _located(spark, folder)
    return sorted(f.getPath().getName() for f in files.listStatus(location)) if files.exists(location) else []


def put_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Writes a small file that appears in one piece; fails if there is one of that name."""
    final, files = _located(spark, f"{folder}/{name}")
    partial = _located(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")[0]
    out = files.create(partial, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if files.exists(final) or not files.rename(partial, final):
        raise FileExistsError(f"{folder}/{name} was written by someone else")


def read_texts(spark: SparkSession, folder: str) -> list[str]:
    """The small files in ``folder``, by name; none if there is no such folder."""
    location, files = _located(spark, folder)
    if not files.exists(location):
        return []
    found = sorted((f.getPath() for f in files.listStatus(location) if not f.getPath().getName().startswith(".")), key=lambda p: p.getName())
    texts = []
    for path in found:
        stream = files.open(path)
        try:
            texts.append(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
    return texts


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this names shared storage.  Where the session leaves it
    unset, a folder under the warehouse (also shared) is used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` to the reliable checkpoint folder and returns it.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the action and again for the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = held.checkpoint(eager=True)
    held.unpersist()
    return stored


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Exposes a result as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's intermediate files."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
