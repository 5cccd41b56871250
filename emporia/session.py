"""A SparkSession configured for the warehouse jobs.

On a cluster the session usually exists already; ``configure`` only adds
the settings the jobs rely on.  The folder for staged intermediates,
``spark.checkpoint.dir``, is fixed when a session starts: a cluster names a
shared one, and ``local_session`` takes it as an argument.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from emporia.sources.staging import TOPIC_PARTITIONS

JOB_SETTINGS = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, turn joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Arrow batches for the few pandas steps.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "emporia",
                  memory: str = "16g", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development runs and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", memory)
               .config(TOPIC_PARTITIONS, str(cores))
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores)))
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
