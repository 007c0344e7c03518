"""Where jobs keep intermediate and output tables.

Jobs that must cut lineage or write tables between steps use a fresh folder
under the cluster's shared checkpoint location (``spark.checkpoint.dir``),
never a machine-local temporary folder. Only a local session without a
configured location gets a private temporary one, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlake-checkpoints-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty, uniquely named folder path under the checkpoint root."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/pitchlake-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new folder under the checkpoint root and return it as read back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


class Scratch:
    """Intermediate tables of one job run, written under the checkpoint root.

    ``keep(df)`` writes ``df`` as Parquet into a new sub-folder and returns
    the table read back: the lineage is cut, the data survives executor loss,
    and loops do not grow their plans. Used in place of repeated
    ``DataFrame.checkpoint()`` calls, whose cost grew with each round here.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.count = 0
        self.paths: dict[int, str] = {}

    def keep(self, df, name: str = "t", partition_by: tuple[str, ...] = ()):
        path = f"{self.root}/{self.count:05d}-{name}"
        self.count += 1
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, table) -> None:
        """Delete a table that ``keep`` returned and that nothing will read again."""
        fs, hpath = _fs(self.spark, self.paths.pop(id(table)))
        fs.delete(hpath, True)
