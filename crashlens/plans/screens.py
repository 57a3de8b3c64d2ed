"""Feature screening jobs that find the factors associated with a fatal outcome.

Fatal is label 0, so a negative correlation means larger values are associated with fatal accidents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.design import FEATURES, PRESENCE_CODES, SEVERITY, STANDARD
from crashlens.functions.codes import collapse, finite_or_null, replace_code
from crashlens.functions.sql import case_when
from crashlens.functions.statistics import weighted_pearson, most_frequent
from crashlens.models.forest import fit_random_forest
from crashlens.models.linear import CONVERGENCE_MAX_ITER, fit_logistic_regression
from crashlens.models.training import TrainingSet
from crashlens.operators import screening
from crashlens.operators.frames import create_local_df, summarize
from crashlens.operators.profiling import label_counts, pad_missing_features
from crashlens.operators.sampling import IS_TRAIN, train_test_split
from crashlens.plans.inputs import (
    CANDIDATE_FEATURES,
    read_labelled,
    read_model_table,
    read_patterns,
    read_sample,
    read_split,
)
from crashlens.schema import JOINED_KEY, MISSING_CODE, report_columns
from crashlens.sources.storage import checkpoint, materialize
from crashlens.sources.tables import read_codebook


def _screen_features(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    correlations_df = screening.compute_target_correlation(rows, columns)
    return screening.select_by_correlation(
        correlations_df, STANDARD.correlation_threshold
    )


def correlation_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the balanced sample's numeric columns for an absolute label correlation above 0.14."""
    return _screen_features(read_sample(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each column with the label over all rows, both zero-filling and excluding nulls."""
    return screening.compute_target_correlation(
        read_labelled(spark, data_dir), CANDIDATE_FEATURES
    ).selectExpr(
        "feature", "correlation AS correlation_zero", "correlation_pairwise", "n_pairs"
    )


def correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each feature with the label per year, to check stability over time."""
    dated_df = read_split(spark, data_dir).filter("accident_year IS NOT NULL")
    correlations_df = screening.compute_target_correlation(
        dated_df, FEATURES, by=["accident_year"]
    )
    return correlations_df.drop("n_pairs", "correlation_pairwise")


def cleaning_correlation_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's label correlation across cleaning stages: raw, imputed and collapsed.

    Cleaning is a value-to-value mapping, so all three are computed from one frequency table.
    """
    counts_df = label_counts(read_labelled(spark, data_dir), FEATURES)
    counts_df = checkpoint(pad_missing_features(counts_df, FEATURES))
    mode = most_frequent("code", "fatal_rows + nonfatal_rows")
    modes_df = summarize(counts_df, ["feature"], f"{mode} AS mode")
    imputed = replace_code("code", MISSING_CODE, "mode")
    flags = {name: collapse(imputed, codes) for name, codes in PRESENCE_CODES.items()}
    stages = {
        "raw": "code",
        "imputed": imputed,
        "collapsed": case_when("feature", flags, imputed),
    }
    stage_counts_df = counts_df.join(F.broadcast(modes_df), "feature").selectExpr(
        "feature",
        *(f"coalesce({expr}, 0) AS {stage}" for stage, expr in stages.items()),
        "posexplode(array(fatal_rows, nonfatal_rows)) AS (label, n_rows)",
    )
    correlation_exprs = (
        f"{weighted_pearson(s, 'label', 'n_rows')} AS correlation_{s}" for s in stages
    )
    return summarize(stage_counts_df, ["feature"], *correlation_exprs)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the cleaned features, to identify redundant ones."""
    population = read_patterns(spark, data_dir)
    return screening.compute_correlation_matrix(
        population.rows, FEATURES, population.weight
    )


def information_gain_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the coded columns by information gain, which treats codes as categorical values."""
    coded_columns = [name for name in report_columns("int") if name != SEVERITY]
    return screening.compute_information_gain(
        read_labelled(spark, data_dir), coded_columns
    )


def learned_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn which codes to collapse into a fatal-risk flag for each column in the codebook."""
    coded_columns = [name for name in report_columns("int") if name != SEVERITY]
    codebook_df = read_codebook(spark, data_dir).filter(
        F.col("field_name").isin(coded_columns)
    )
    (columns,) = codebook_df.agg(F.collect_set("field_name")).first()
    return screening.group_codes(read_labelled(spark, data_dir), sorted(columns))


def screened_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the features selected by correlation on the training rows."""
    schema = "term string, correlation double, coefficient double"
    sample_df = train_test_split(
        read_sample(spark, data_dir),
        JOINED_KEY,
        STANDARD.train_share,
        STANDARD.split_seed,
    )
    train_df = materialize(
        sample_df.filter(IS_TRAIN).selectExpr("label", *CANDIDATE_FEATURES), "train"
    )
    screened_df = (
        _screen_features(train_df, CANDIDATE_FEATURES)
        .filter("selected")
        .drop("selected")
    )
    selected = dict(sorted(screened_df.collect()))
    imputed_df = train_df.selectExpr(
        "label",
        *(f"coalesce({finite_or_null(name)}, 0D) AS {name}" for name in selected),
    )
    training = TrainingSet.of(imputed_df, list(selected))
    if not training.has_both_labels:
        return create_local_df(spark, [], schema)
    terms = fit_logistic_regression(training, iterations=CONVERGENCE_MAX_ITER).terms
    rows = [
        (term, selected.get(term), coefficient) for term, coefficient in terms.items()
    ]
    return create_local_df(spark, rows, schema)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest importance, alongside their correlation screen results.

    `importance` is a feature's share of the information gain from the trees' splits. `correlation`
    and `selected` come from screening the same cleaned training rows.
    """
    schema = (
        "feature string, importance double, importance_rank int, "
        "correlation double, selected boolean"
    )
    table = read_model_table(spark, data_dir)
    if not table.training.has_both_labels:
        return create_local_df(spark, [], schema)
    importances = fit_random_forest(table.training).importances()
    screen_results = _screen_features(
        table.rows.filter(IS_TRAIN), list(FEATURES)
    ).collect()
    screen_results.sort(key=lambda row: (-importances[row.feature], row.feature))
    rows = [
        (row.feature, importances[row.feature], rank, row.correlation, row.selected)
        for rank, row in enumerate(screen_results, start=1)
    ]
    return create_local_df(spark, rows, schema)
