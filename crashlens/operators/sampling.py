"""Deterministic sampling, train/test splits and fold assignment.

All three are projections or filters on a hash of the key columns: they need no shuffle, rows with
equal keys stay together, and Spark can push them below a join. Each uses its own salt, so a sample
and a split with the same seed are still independent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crashlens.functions.draws import draw_below, digest_to_int, key_digest
from crashlens.functions.sql import literal, quote

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def sample_digest_expr(keys: Sequence[str], seed: int) -> str:
    """Return the SQL expression for the key digest used by `stratified_sample`."""
    return key_digest(f"sample:{seed}", keys)


def stratified_sample(
    df: DataFrame,
    label: str,
    fractions: Mapping[int, float],
    keys: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Keep each row with the probability given for its class. Unlisted classes are dropped."""
    return df.filter(sample_predicate(label, fractions, keys, seed))


def sample_predicate(
    label: str, fractions: Mapping[int, float], keys: Sequence[str], seed: int
) -> str:
    """Return the SQL predicate that `stratified_sample` filters on."""
    class_predicates = (
        f"{quote(label)} = {literal(value)} AND {draw_below(sample_digest_expr(keys, seed), fraction)}"
        for value, fraction in fractions.items()
    )
    return " OR ".join(class_predicates) or "false"


def train_test_split(
    df: DataFrame, keys: Sequence[str], train_fraction: float = 0.7, seed: int = 123
) -> DataFrame:
    """Add a `split` column: 'train' for about `train_fraction` of the keys, otherwise 'test'."""
    is_train = draw_below(key_digest(f"split:{seed}", keys), train_fraction)
    return df.selectExpr("*", f"IF({is_train}, 'train', 'test') AS split")


def assign_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int = 5, seed: int = 123
) -> DataFrame:
    """Add a `fold` column with values from 0 to `n_folds` - 1."""
    key_hash = digest_to_int(key_digest(f"fold:{seed}", keys))
    return df.selectExpr("*", f"int({key_hash} % {n_folds}) AS fold")
