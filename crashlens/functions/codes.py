"""SQL expressions for recoding individual values."""

from collections.abc import Iterable, Mapping

from crashlens.functions.sql import is_in, literal, case_when


def recode(value: str, mapping: Mapping) -> str:
    """Apply all replacements in `mapping` at once. Null and unmapped values pass through."""
    return case_when(
        value, {old: literal(new) for old, new in mapping.items()}, otherwise=value
    )


def collapse(value: str, codes: Iterable[int], target_code: int = 1) -> str:
    """Map each of `codes` to `target_code`. Null and unlisted codes pass through."""
    return f"IF({is_in(value, codes)}, {target_code}, {value})"


def replace_code(value: str, code: int, replacement: str) -> str:
    """Replace `code` with the `replacement` expression."""
    return f"IF({value} = {code}, {replacement}, {value})"


def finite_or_null(value: str) -> str:
    """Cast the value to double, returning null for NaN and infinite values."""
    return f"IF(abs(double({value})) < double('inf'), double({value}), NULL)"
