"""Spark configuration defaults, applied to a new session or temporarily to an existing one."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # This is also the minimum split size. The inputs compress so well that 4 MB holds a million rows.
    "spark.sql.files.openCostInBytes": str(256 * 2**10),
}


def start_session(app_name: str, conf: Mapping[str, Any]) -> SparkSession:
    """Start a session with the defaults and ``conf``, or apply them to the active session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **conf})
        .getOrCreate()
    )


def get_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` whose keys are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SESSION_DEFAULTS
) -> AbstractContextManager[None]:
    """Apply ``defaults`` to unset session keys for the duration of the ``with`` block."""
    return temporary_conf(spark, get_missing_defaults(spark, defaults))


@contextmanager
def temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply ``conf`` to the session and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    changed_keys = [key for key in conf if conf[key] != previous_conf[key]]
    try:
        for key in changed_keys:
            spark.conf.set(key, conf[key])
        yield
    finally:
        for key in changed_keys:
            if previous_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_conf[key])
