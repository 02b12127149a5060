"""SparkSession factory with defaults tuned for tallyrank jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when every rank partition fits this size, to avoid sorting the edges.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for each column costs several JVM calls, which adds up in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let later loop iterations reuse the code generated for the first.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tallyrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. The master and ``spark.checkpoint.dir`` are left to the cluster.

    Results do not depend on these settings, so the library works with any other session too.
    """
    conf = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
