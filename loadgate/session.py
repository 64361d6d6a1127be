"""SparkSession setup for the CLI. Library functions use the caller's session instead."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session and config key: the original value, followed by each active override, oldest first.
_conf_overrides: dict[tuple[object, str], dict[object, str | None]] = {}
_conf_overrides_lock = Lock()


def session_builder(app_name: str = "loadgate") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    override_key = (spark._jsparkSession, key)
    token = object()
    with _conf_overrides_lock:
        previous_values = _conf_overrides.get(override_key) or {
            None: spark.conf.get(key, None)
        }
        spark.conf.set(key, value)
        _conf_overrides[override_key] = previous_values | {token: value}
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del _conf_overrides[override_key][token]
            *older_values, latest_value = _conf_overrides[override_key].values()
            if not older_values:
                del _conf_overrides[override_key]
            if latest_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, latest_value)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the original values on exit.

    Session config is shared across threads. When contexts overlap, the most recent active override
    takes precedence, and the original value is restored only after the last context exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield
