"""Date and time expressions, independent of the session's time zone and parser policy."""

from crashlens.functions.sql import literal

_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_date(text: str) -> str:
    """Parse a date in strict dd/MM/yyyy format, returning null if it is invalid."""
    iso_date = f"concat_ws('-', substr({text}, 7, 4), substr({text}, 4, 2), substr({text}, 1, 2))"
    return (
        f"IF({text} RLIKE {literal(_DATE_PATTERN)}, try_cast({iso_date} AS date), NULL)"
    )


def format_month(date_expr: str) -> str:
    """Format a date or timestamp as yyyy-MM."""
    return f"substr(string(date({date_expr})), 1, 7)"


def epoch_micros(timestamp_ntz: str) -> str:
    """Convert a TIMESTAMP_NTZ to microseconds since the epoch, unaffected by DST transitions."""
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp_ntz})"
