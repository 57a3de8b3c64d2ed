"""SQL expressions for vector arithmetic on feature columns and fitted model parameters."""

from collections.abc import Sequence

from crashlens.functions.sql import array, literal, quote


def assemble_features(features: Sequence[str]) -> str:
    """Combine the feature columns into an array of doubles."""
    return array(f"double({quote(feature)})" for feature in features)


def dot(features: Sequence[str], weights: Sequence[str]) -> str:
    """Build the dot product of feature columns and weights given as SQL expressions."""
    terms = (
        f"{quote(f)} * {weight}" for f, weight in zip(features, weights, strict=True)
    )
    return f"({' + '.join(terms) or '0D'})"


def squared_distance(features: Sequence[str], point: Sequence[float]) -> str:
    diffs = (
        f"({quote(f)} - {literal(float(x))})"
        for f, x in zip(features, point, strict=True)
    )
    return f"({' + '.join(f'{diff} * {diff}' for diff in diffs)})"
