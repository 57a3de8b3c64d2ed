"""Deterministic pseudorandom values derived from a row's key.

Spark's seeded `sample` and `randomSplit` select different rows when the partitioning changes.
Hashing the key gives the same result on every cluster and in every retry. Samples and splits use
MD5 so that other engines can reproduce them.
"""

import math
from collections.abc import Sequence

from crashlens.functions.sql import literal, quote

_HASH_PREFIX_DIGITS = 8
# The acceptance rate is at least 45%, so the chance of all attempts failing is below double epsilon.
_MAX_POISSON_ATTEMPTS = 64
_STIRLING_SHIFT = 8


def key_digest(salt: str, keys: Sequence[str]) -> str:
    """Compute the MD5 of a salt and a row's keys. Different salts give independent digests."""
    key_exprs = ", ".join(f"string({quote(key)})" for key in keys)
    return f"md5(concat_ws('|', {literal(salt)}, {key_exprs}))"


def digest_to_int(digest: str) -> str:
    """Convert the digest's first eight hex digits to a uniform integer in [0, 2^32)."""
    return f"bigint(conv(substr({digest}, 1, {_HASH_PREFIX_DIGITS}), 16, 10))"


def draw_below(digest: str, fraction: float) -> str:
    """Check whether `digest_to_int` / 2^32 < `fraction`, comparing in hex to avoid a conversion."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    threshold = math.ceil(fraction * 16**_HASH_PREFIX_DIGITS)
    return (
        "true"
        if threshold == 16**_HASH_PREFIX_DIGITS
        else f"{digest} < '{threshold:0{_HASH_PREFIX_DIGITS}x}'"
    )


def uniform(salt: str, keys: Sequence[str]) -> str:
    """A double strictly between 0 and 1, for draws that no other engine has to reproduce."""
    bits = f"shiftrightunsigned(xxhash64({literal(salt)}, {', '.join(map(quote, keys))}), 12)"
    return f"(({bits} + 0.5D) / {2**52})"


def poisson(mean: str, salt: str, keys: Sequence[str]) -> str:
    """Sample an exact Poisson count for an integer mean >= 1, at a cost independent of the mean.

    Uses ratio-of-uniforms rejection sampling (Stadlober, 1990): a count is proposed from two
    uniform samples and accepted based on its probability relative to that of the mode.
    """
    u, v = (uniform(f"{salt}:{name}", [*keys, "_attempt"]) for name in "uv")
    slope = literal(math.sqrt(8 / math.e))
    offset = literal(3 - math.sqrt(12 / math.e))
    width = f"({slope} * sqrt({mean} + 0.5D) + {offset})"
    proposal = f"floor({mean} + 0.5D + {width} * ({v} - 0.5D) / {u})"
    is_accepted = f"_k >= 0 AND 2 * ln({u}) <= {_log_poisson_ratio('double(_k)', f'double({mean})')}"
    attempt = f"get(filter(array({proposal}), _k -> {is_accepted}), 0)"
    return f"""aggregate(sequence(1, {_MAX_POISSON_ATTEMPTS}), bigint(NULL),
        (_drawn, _attempt) -> coalesce(_drawn, {attempt}), _drawn -> coalesce(_drawn, {mean}))"""


def _log_poisson_ratio(count: str, mean: str) -> str:
    """Compute ln(P(count) / P(mean)) in a form that avoids catastrophic cancellation.

    Both factorial arguments are shifted up into the range where Stirling's series is accurate.
    """
    z, w = (f"({value} + {_STIRLING_SHIFT})" for value in (count, mean))
    shift_correction = " * ".join(
        f"({count} + {i}) / ({mean} + {i})" for i in range(1, _STIRLING_SHIFT + 1)
    )
    series_z, series_w = (f"(1 / (12 * {x}) - 1 / (360 * pow({x}, 3)))" for x in (z, w))
    return f"""({count} - {mean}) * (1 - log1p({_STIRLING_SHIFT} / {mean}))
        - ({z} + 0.5D) * log1p(({count} - {mean}) / {w})
        - {series_z} + {series_w} + ln({shift_correction})"""
