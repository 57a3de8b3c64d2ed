"""Logging helpers for intermediate job findings.

Messages go to the `crashlens` logger at INFO level, or to stderr if logging is not configured.
Raise that logger's level to silence them.
"""

import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from crashlens.operators.frames import create_local_df

log = logging.getLogger("crashlens")
log.setLevel(log.level or logging.INFO)


def log_finding(message: str) -> None:
    if log.hasHandlers():
        log.info("%s", message)
    elif log.isEnabledFor(logging.INFO):
        print(message, file=sys.stderr)


def log_summary(
    title: str, summary_df: DataFrame, sort_key: Callable | None = None
) -> DataFrame:
    """Collect and log a summary, and return it as a local DataFrame to avoid recomputation.

    Use only for summaries whose size depends on the number of columns, classes or models rather
    than on data volume.
    """
    rows = summary_df.collect()
    if sort_key:
        rows.sort(key=sort_key)
    log_finding(f"{title}\n{format_table(summary_df.columns, rows)}")
    return create_local_df(summary_df.sparkSession, rows, summary_df.schema)


def format_table(header: Sequence[str], rows: Sequence[Sequence]) -> str:
    lines = [list(header), *([_format_cell(cell) for cell in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join(
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in lines
    )


def _format_cell(value) -> str:
    if value is None:
        return "null"
    return f"{value:.4f}" if isinstance(value, float) else str(value)
