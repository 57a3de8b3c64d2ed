"""Intermediate tables whose upstream shuffle files are cleaned up as soon as the table is written.

Text operators chain several large shuffles, whose files would otherwise stay on the executors'
disks until garbage collection happens to release them.
"""

from pyspark.sql import DataFrame

from crashlens.session import session_settings
from crashlens.sources import storage

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to a table that is retained because an operator's result reads from it."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return storage.materialize(df, purpose)


class Scratch(storage.Scratch):
    def table(self, df: DataFrame) -> DataFrame:
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().table(df)
