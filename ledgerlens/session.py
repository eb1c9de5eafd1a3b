"""Session construction and shared-storage locations.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
need a folder every executor can reach.  That folder is the one the cluster
names in ``spark.checkpoint.dir``; it is read from the session, never invented
here, so a job on a cluster never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    ``master`` is left to the launcher (spark-submit) unless given.  ``conf``
    entries override the defaults; set ``spark.checkpoint.dir`` there (or in
    the cluster's defaults) to a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: the caller has to name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage "
            "(HDFS, object store or a shared mount) before running this job")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return the
    checkpointed frame: later actions read it back instead of recomputing
    (for instance, model inference runs once however many sinks follow)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/ledgerlens-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, rows_per_group: int | None = None) -> DataFrame:
    """``df`` written to a fresh folder and read back.  Unlike a checkpoint, this
    tells Spark how large the table is, so a small one can be broadcast.

    Spark holds whole row groups of Parquet in memory, up to some thousand rows of
    them.  Where rows are megabytes long, ``rows_per_group`` keeps those groups small."""
    path = work_path(df.sparkSession, name)
    options = {} if rows_per_group is None else {"parquet.block.row.count.limit": str(rows_per_group)}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session beside ``spark``, with its settings, that tells apart columns whose
    names differ only in case."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session
