"""Feature screening by association with the label or other features, for all columns in one pass."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from crashlens.functions.codes import finite_or_null
from crashlens.functions.sql import array, literal, name_at, quote
from crashlens.functions.statistics import (
    weighted_pearson,
    weighted_entropy,
    point_biserial,
    total,
)
from crashlens.functions.vectors import assemble_features
from crashlens.operators.frames import (
    count_patterns,
    create_local_df,
    get_numeric_columns,
    summarize,
)
from crashlens.operators.profiling import label_counts, pad_missing_features
from crashlens.sources.storage import checkpoint

_CODE_GROUPS_DDL = (
    "feature string, code int, fatal_share double, flag int, correlation double"
)
_TIE_TOLERANCE = 1e-12


def compute_target_correlation(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's r between each column (default: all numeric) and a 0/1 `label`, per group.

    `correlation` treats null, NaN and infinite values as 0. `correlation_pairwise` excludes those
    rows and uses the remaining `n_pairs`. Both are null if either variable is constant. `n_rows`
    counts all rows and `fatal_rows` those with label 0. Without `by`, every column is listed even
    for empty input.
    """
    if columns is None:
        columns = [
            name for name in get_numeric_columns(df) if name not in ("label", *by)
        ]
    moments = compute_label_moments(df, columns, by)
    if not by:
        all_features = create_local_df(df.sparkSession, zip(columns), "feature string")
        moments = moments.unionByName(all_features, allowMissingColumns=True)
    return correlate_moments(moments, by)


def compute_label_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate moments per column and label for `compute_target_correlation`. Supports streaming."""
    group_columns = [*map(quote, by), "label"]
    unpivoted = df.selectExpr(
        *group_columns, f"posexplode({assemble_features(columns)}) AS (slot, x)"
    ).selectExpr(*group_columns, "slot", f"{finite_or_null('x')} AS x")
    moments = summarize(
        unpivoted,
        [*by, "label", "slot"],
        "count(*) AS n_rows",
        "count(x) AS n_known",
        "sum(x) AS total",
        "var_pop(x) * count(x) AS scatter",
        "min(x) AS lowest",
        "max(x) AS highest",
    )
    return moments.selectExpr("*", f"{name_at(columns, 'slot')} AS feature").drop(
        "slot"
    )


def correlate_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the `compute_target_correlation` result from `compute_label_moments` output."""
    pairwise = point_biserial("n_known", "try_divide(total, n_known)", "scatter")
    # Filling missing values with zero shifts the mean and increases the sum of squared deviations.
    added_scatter = "try_divide(total * total, n_known) * (n_rows - n_known) / n_rows"
    zero_filled = point_biserial(
        "n_rows",
        "coalesce(total, 0D) / n_rows",
        f"coalesce(scatter + {added_scatter}, 0D)",
    )
    # Detect constant columns with min/max, since merged variances can carry floating-point error.
    varies = "min(lowest) < max(highest)"
    varies_with_zeros = f"{varies} OR sum(n_known) < sum(n_rows) AND min(lowest) != 0"
    return summarize(
        moments,
        [*by, "feature"],
        f"{total('n_rows')} AS n_rows",
        f"{total('n_rows', 'label = 0')} AS fatal_rows",
        f"IF({varies_with_zeros}, {zero_filled}, NULL) AS correlation",
        f"{total('n_known')} AS n_pairs",
        f"IF({varies}, {pairwise}, NULL) AS correlation_pairwise",
    )


def select_by_correlation(correlations: DataFrame, threshold: float) -> DataFrame:
    """Mark features as `selected` if their absolute correlation is strictly above `threshold`."""
    exceeds_threshold = (
        f"coalesce(abs(correlation) > {literal(float(threshold))}, false)"
    )
    return correlations.selectExpr(
        "feature", "correlation", f"{exceeds_threshold} AS selected"
    )


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute Pearson's r for each pair of integer columns, over rows where both are non-null."""
    indices_a, indices_b = zip(*combinations(range(len(columns)), 2))
    index_a, index_b = (
        f"{array(map(str, indices))}[pair]" for indices in (indices_a, indices_b)
    )
    value_pairs = (
        df.selectExpr(f"{array(map(quote, columns))} AS codes", f"{weight} AS n_rows")
        .selectExpr("*", f"explode(sequence(0, {len(indices_a) - 1})) AS pair")
        .selectExpr(
            "pair", f"codes[{index_a}] AS a", f"codes[{index_b}] AS b", "n_rows"
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    padding = df.sparkSession.range(len(indices_a), numPartitions=1).selectExpr(
        "int(id) AS pair", "0 AS a", "0 AS b", "0L AS n_rows"
    )
    counts = count_patterns(value_pairs, ["pair", "a", "b"], "n_rows").unionByName(
        padding
    )
    return summarize(
        counts, ["pair"], f"{weighted_pearson('a', 'b', 'n_rows')} AS r"
    ).selectExpr(
        f"{name_at(columns, index_a)} AS feature_a",
        f"{name_at(columns, index_b)} AS feature_b",
        "r AS correlation",
    )


def compute_information_gain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each categorical column's information gain, in bits, for a 0/1 `label`."""
    label_entropy = weighted_entropy("sum(fatal_rows)", "sum(nonfatal_rows)")
    conditional_entropy = f"sum({weighted_entropy('fatal_rows', 'nonfatal_rows')})"
    return summarize(
        pad_missing_features(label_counts(df, columns), columns),
        ["feature"],
        "count_if(fatal_rows + nonfatal_rows > 0) AS n_categories",
        f"try_divide({label_entropy} - {conditional_entropy}, sum(fatal_rows + nonfatal_rows)) AS gain",
    ).selectExpr(
        "feature",
        "n_categories",
        "IF(n_categories > 1, greatest(gain, 0D), 0D) AS gain_bits",
    )


def group_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, set `flag` on the subset of codes most strongly correlated with label 0.

    The optimal subset is always the codes above some `fatal_share` threshold, so only those splits
    are evaluated, using counts aggregated by share. Ties go to the highest threshold. A column whose
    codes all have the same share gets no flags and a null `correlation`.
    """
    if not columns:
        return create_local_df(df.sparkSession, [], _CODE_GROUPS_DDL)
    codes = checkpoint(label_counts(df, columns)).selectExpr(
        "*", "fatal_rows / (fatal_rows + nonfatal_rows) AS fatal_share"
    )
    feature_window = "PARTITION BY feature"
    preceding_window = f"{feature_window} ORDER BY fatal_share DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    counts_by_share = summarize(
        codes,
        ["feature", "fatal_share"],
        "double(sum(fatal_rows)) AS rows_0",
        "double(sum(nonfatal_rows)) AS rows_1",
    )
    candidates = counts_by_share.selectExpr(
        "feature",
        "fatal_share AS cut",
        *(
            f"sum(rows_{label}) OVER ({preceding_window}) AS in_{label}"
            for label in (0, 1)
        ),
        *(
            f"sum(rows_{label}) OVER ({feature_window}) AS all_{label}"
            for label in (0, 1)
        ),
    )
    variance_product = "(in_0 + in_1) * (all_0 + all_1 - in_0 - in_1) * all_0 * all_1"
    best_candidates = (
        candidates.selectExpr(
            "*",
            f"try_divide(in_1 * all_0 - in_0 * all_1, sqrt({variance_product})) AS r",
        )
        .selectExpr("*", f"min(r) OVER ({feature_window}) AS lowest")
        .filter(f"r <= lowest + {literal(_TIE_TOLERANCE)}")
    )
    thresholds = summarize(
        best_candidates, ["feature"], "max(cut) AS cut", "max_by(r, cut) AS correlation"
    )
    return codes.join(thresholds, "feature", "left").selectExpr(
        "feature",
        "code",
        "fatal_share",
        "IF(fatal_share > cut, 1, 0) AS flag",
        "correlation",
    )
