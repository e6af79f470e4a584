"""Spark session creation and configuration helpers."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# These settings do not affect results. They only improve performance and the readability of printed timestamps.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("alongside").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass
class _ConfOverride:
    value: str
    before: str | None
    users: int = 0


_conf_overrides: dict[tuple[SparkSession, str], _ConfOverride] = {}
_conf_overrides_lock = threading.Lock()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a Spark SQL config value for the duration of a `with` block.

    Session config is shared across threads, so blocks may overlap only if they request the same value.
    The original value is restored when the last block exits.
    """
    with _conf_overrides_lock:
        override = _conf_overrides.setdefault(
            (spark, key), _ConfOverride(value, spark.conf.get(key, None))
        )
        if override.value != value:
            raise RuntimeError(
                f"{key} is held at {override.value} by another job of this session"
            )
        override.users += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            override.users -= 1
            if not override.users:
                del _conf_overrides[spark, key]
                if override.before is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, override.before)
