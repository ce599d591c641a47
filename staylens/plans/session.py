"""Session settings and the shared folder the jobs write to.

Jobs that publish tables or cut lineage need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``spark.staylens.output.dir`` for published tables); the jobs read it
from the session and refuse to guess a machine-local path. Only a
``local[...]`` session with neither setting gets a fresh temporary folder,
which is what tests and one-machine runs want.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.staylens.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the reports are designed for. AQE re-plans joins from real sizes
# (switching to broadcast only when a side proves small) and splits skewed
# shuffle partitions; UTC keeps calendar dates stable.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "staylens", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set: point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-checkpoint-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession) -> str:
    """Root folder for published tables and streaming state."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/staylens"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step must see exactly the rows an earlier step saw,
    even if executors are lost and stages are recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
