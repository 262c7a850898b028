"""Session helpers: building a session for the command line, and finding the
shared folder that jobs use to cut lineage and keep stream state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "hotcube", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs rely on.

    Adaptive execution coalesces the small shuffles that follow the count,
    and the session time zone is pinned so day boundaries do not move with
    the machine running the job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Reducers that coalesce toward 128 MB keep every shuffle read well
        # inside executor memory; scans keep Spark's 128 MB splits.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and result tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one. Otherwise a ``_hotcube`` folder below the session's
    ``spark.sql.warehouse.dir``, the storage the session already uses for
    managed tables; no machine-local default is invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example --conf spark.checkpoint.dir=hdfs:///tmp/hotcube)")
        default = spark._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        on_this_machine = (warehouse if ":" in warehouse else default).startswith("file:")
        if on_this_machine and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set, and the warehouse folder "
                               f"{warehouse} is local to each machine of the cluster")
        root = f"{warehouse.rstrip('/')}/_hotcube"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the folder named by the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run's own output."""
    return f"{checkpoint_root(spark)}/hotcube-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy.

    Used on small, bounded intermediates (a count cube, a label table)
    whose lineage reaches back to a full scan: after this, a lost executor
    costs a re-read of the small copy, not a re-scan of the input.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with :func:`scratch_path` and no
    longer needs."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
