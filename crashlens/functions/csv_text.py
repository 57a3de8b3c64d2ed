"""SQL expressions for strict CSV parsing.

Spark's CSV reader accepts stray quotes and its casts accept whitespace and plus signs, so neither
reliably detects malformed lines. All regex quantifiers are possessive, which keeps matching time
linear and stack usage constant regardless of field length.
"""

from collections.abc import Iterable

from crashlens.functions.codes import finite_or_null
from crashlens.functions.sql import literal

_UNQUOTED_FIELD = r'[^,"]*+'
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?>"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'\G"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'

_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_SCIENTIFIC = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[Ee][+-]?[0-9]++)?\z"

# Fields that can be validated without a cast: empty, or with too few digits to overflow.
_FAST_PATH_PATTERNS = {
    "int": r"(?:-?[0-9]{1,9}+)?+",
    "bigint": r"(?:-?[0-9]{1,18}+)?+",
    "double": r"(?:-?[0-9]{1,308}+(?:\.[0-9]++)?+)?+",
    "string": _FIELD,
}

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: str) -> str:
    """Split a line into fields and strip their outer quotes. Return null for malformed quoting.

    A field must either contain no double quotes or be fully quoted, with inner quotes escaped by
    doubling. Inner quotes are unescaped later by `parse_field`.
    """
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {line} RLIKE {literal(_WELL_QUOTED_LINE)}
             THEN regexp_extract_all(concat({line}, ','), {literal(_FIELD_CONTENT)}, 1)
        END"""


def matches_fast_path(line: str, sql_types: Iterable[str]) -> str:
    """Accept nearly all valid lines with a single regex. A non-matching line may still be valid."""
    fields_pattern = ",".join(_FAST_PATH_PATTERNS[sql_type] for sql_type in sql_types)
    line_pattern = rf"\A{fields_pattern}\z"
    return f"{line} RLIKE {literal(line_pattern)}"


def matches_type(field: str, type_expr: str) -> str:
    """Check whether a field is empty or valid for the SQL type named by `type_expr`.

    A number is an optional minus sign followed by ASCII digits, within its type's range. A double
    may also have a decimal point followed by digits.
    """
    is_integer, is_decimal = (
        f"{field} RLIKE {literal(pattern)}" for pattern in (_INTEGER, _DECIMAL)
    )
    return f"""({field} = '' OR CASE {type_expr}
        WHEN 'int' THEN {is_integer} AND try_cast({field} AS int) IS NOT NULL
        WHEN 'bigint' THEN {is_integer} AND try_cast({field} AS bigint) IS NOT NULL
        WHEN 'double' THEN {is_decimal} AND {finite_or_null(f"try_cast({field} AS double)")} IS NOT NULL
        ELSE true END)"""


def parse_field(field: str, sql_type: str) -> str:
    """Parse a field from `split_fields` that passes `matches_type`. Empty fields become null."""
    unescaped = f"""replace({field}, '""', '"')"""
    value = unescaped if sql_type == "string" else f"try_cast({field} AS {sql_type})"
    return f"IF({field} = '', NULL, {value})"


def type_rank(field: str) -> str:
    """Return the `INFERRED_TYPES` index of the field's narrowest type, or null if it is empty."""
    return f"""
        CASE WHEN octet_length({field}) = 1 AND {field} >= '0' AND {field} <= '9' THEN 0
             WHEN {field} RLIKE {literal(_INTEGER)} THEN
                  CASE WHEN try_cast({field} AS int) IS NOT NULL THEN 0
                       WHEN try_cast({field} AS bigint) IS NOT NULL THEN 1
                       ELSE 2 END
             WHEN {field} RLIKE {literal(_SCIENTIFIC)} THEN 2
             WHEN {field} != '' THEN 3
        END"""
