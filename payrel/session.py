"""SparkSession setup for the CLI. Library functions work with any session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from payrel.workspace import is_local

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Settings in spark-defaults.conf and spark-submit's --conf override these defaults.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.log.level": "ERROR",
    # Long-running streams would otherwise keep every checkpoint until they end.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "payrel") -> SparkSession:
    """Return the active session, or create one with ``DEFAULT_SPARK_CONF``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # Without a JVM, SparkConf would not see the settings that the application was started with.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if is_local(spark) and not conf.contains(_SHUFFLE_PARTITIONS):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
