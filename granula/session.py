"""Session helpers: building a session, locating the checkpoint and output folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Spark conf key naming the folder where jobs write their result tables.
OUTPUT_DIR_CONF = "spark.granula.output.dir"


def build_session(master: str | None = None, app: str = "granula",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    Adaptive execution is on (partition coalescing and skew-join splitting),
    the session time zone is UTC and the web UI is off. Cluster deployments
    normally pass ``master=None`` and size ``spark.sql.shuffle.partitions``
    from the data volume.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the context's checkpoint directory, else ``spark.checkpoint.dir``
    from the session conf. Raises when neither is set: iterative jobs cut
    their lineage there, and a machine-local default would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the result table ``name``.

    Uses ``spark.granula.output.dir`` when set, else a ``granula-output``
    folder beside the checkpoints.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/granula-output"
    return root.rstrip("/") + "/" + name


#: Spark conf key naming the folder where multi-stage jobs keep their progress.
STATE_DIR_CONF = "spark.granula.state.dir"


def progress_dir(spark: SparkSession, source: DataFrame, *params: object) -> str:
    """Folder in which the runs of a job over the ``source`` table keep their progress.

    It lies under ``spark.granula.state.dir``, else beside the checkpoints of all applications, so a job started
    anew finds what a stopped one had finished. Each input (by path, size and time of its files) and each set of
    parameters has its own.
    """
    from granula.operators.state import input_key

    root = spark.conf.get(STATE_DIR_CONF, None)
    if not root:
        # Spark gives each application a folder of its own inside the configured one.
        root = checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/granula-progress"
    return root.rstrip("/") + "/" + input_key(source, *params)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Session settings for the time of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
