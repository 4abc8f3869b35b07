"""SparkSession setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # Each stream has its own scheduler pool, so a long refresh does not block question answering.
    "spark.scheduler.mode": "FAIR",
    # Long-running streams truncate lineage in every batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh overflows the default codegen cache, which would force recompilation every cycle.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "topicloom", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``config`` and spark-submit settings override the defaults."""
    overrides = list((config or {}).items())
    # Settings from spark-submit are only visible once the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULTS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(name).getOrCreate()
