"""SparkSession setup for the CLI. The library itself works with any session it is given."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming ranks every micro-batch, so checkpoints would accumulate without cleanup.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the `spark-submit` setting applies."""
    builder = SparkSession.builder.appName("trailkeeper").config(
        map=DEFAULT_SPARK_CONF | dict(spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
