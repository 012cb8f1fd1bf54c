"""The shared work folder for job outputs, stream checkpoints and lineage cuts.

On a cluster every executor must see the same folder, so jobs write under the
folder named by the session's ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0]
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session; sets a private one only for local sessions."""
    root = _configured_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="basketry-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root; nothing is created yet."""
    return f"{shared_root(spark)}/basketry/{purpose}-{uuid.uuid4().hex[:12]}"


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because nothing was written at its path yet, not for any other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder, in whatever file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return the stored copy."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
