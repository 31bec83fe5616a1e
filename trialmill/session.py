"""SparkSession setup for the CLI. The library itself accepts any session."""

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or the cluster defaults.
_DEFAULT_SPARK_CONF = {
    # Streaming state retains every key seen, so use RocksDB to avoid being limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Get or create a session with the master and resources passed to spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    for key, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
