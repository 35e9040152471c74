"""Where jobs keep their outputs and state: under the session's checkpoint folder.

Jobs that write tables, quarantines, reports or streaming checkpoints put them
below the shared folder named by ``spark.checkpoint.dir``, which a cluster sets
to storage every executor can reach. State folders are keyed by job name and by
the input location, so rerunning a job on the same input resumes its state,
while different inputs never share state.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` must be set. Only a local-mode
    session without it gets a private temporary folder, created once per
    application.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="gambit-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for a job's persistent state over one input location."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/gambit/{job}/{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """Fresh folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/gambit/{job}/run-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives lost executors)."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Later actions (a text rendering, the caller's own) then read the stored
    result instead of recomputing it, and a lost executor costs a re-read.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, empty with the columns of ``ddl`` if nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return spark.createDataFrame([], ddl)
        raise
