"""Session-level helpers: where a job may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


#: The folder of each table that :func:`stored` wrote in this process.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting (a test or a laptop run) gets a fresh private folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="shoplens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder (cutting its lineage) and read back.

    A reliable checkpoint survives the loss of the executors that computed it, unlike a
    local one, and the folder comes from :func:`shared_root`.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used folder under the shared root, named for the job run."""
    return f"{shared_root(spark)}/shoplens/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """``df`` written as a new Parquet table in the shared folder and read back.

    A checkpoint remembers what the planner has derived about its columns.  In a loop these facts
    multiply with every turn until planning takes longer than the work; a table read from storage has none.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def released(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned, once nothing will read them again.

    Other tables are left alone.
    """
    for table in tables:
        path = _FOLDERS.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python."""
    return path[5:] if path.startswith("file:") else path

