"""Session settings the jobs are tuned for, and the shared checkpoint folder."""
from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for these plans: adaptive execution re-plans joins
# from measured sizes (broadcasting small dimensions, splitting skewed
# partitions) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shiftwatch", **conf) -> SparkSession:
    """A session for local runs and tests (cluster jobs take the cluster's session)."""
    b = SparkSession.builder.master(master).appName(app_name)
    settings = {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        **conf,
    }
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Where driver and executors share intermediate data and stored results.

    ``spark.checkpoint.dir``; where that is unset, a folder in the warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared").rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
