"""Class-balanced casualty sampling and model input preparation."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from crashlens.datasets.joined import join_reports, join_labelled_casualties
from crashlens.design import (
    FATAL,
    FEATURES,
    LABELS,
    NONFATAL,
    SEVERITY,
    SEVERITY_LABELS,
    STANDARD,
    StudyDesign,
)
from crashlens.functions.sql import quote, explode_rows
from crashlens.functions.statistics import total
from crashlens.models.training import TrainingSet
from crashlens.operators.cleaning import collapse_codes, recode_label, replace_sentinels
from crashlens.operators.frames import create_local_df, with_column_exprs, summarize
from crashlens.operators.profiling import audit_sentinels, profile_columns
from crashlens.operators.sampling import (
    IS_TEST,
    IS_TRAIN,
    sample_predicate,
    stratified_sample,
    train_test_split,
)
from crashlens.schema import ACCIDENT_KEY, JOINED_KEY, Reports
from crashlens.sources.storage import materialize


def sample_balanced_casualties(
    reports: Reports, design: StudyDesign = STANDARD
) -> DataFrame:
    """Return all casualties of fatal accidents and a deterministic sample of the rest."""
    casualties = join_labelled_casualties(reports, accidents_first=True)
    fractions = _get_sampling_fractions(design)
    return stratified_sample(
        casualties, "label", fractions, JOINED_KEY, design.sample_seed
    )


def materialize_sample_with_count(
    reports: Reports, design: StudyDesign = STANDARD
) -> tuple[DataFrame, int]:
    """Materialize the balanced sample and count all joined rows, running the joins only once.

    The sample matches `sample_balanced_casualties`, and the count includes unlabelled rows.
    Unsampled rows enter the second join with only their keys and are stored as runs of nulls, which
    take almost no space. An `Observation` would avoid storing them, but in Spark 4.1 it leaves the
    session unable to send some MLlib models to tasks.
    """
    is_sampled = sample_predicate(
        "label", _get_sampling_fractions(design), JOINED_KEY, design.sample_seed
    )
    payload_columns = {*reports.accidents.columns, *reports.casualties.columns} - {
        *JOINED_KEY,
        SEVERITY,
    }

    def nullify_unsampled(df: DataFrame, columns: set[str]) -> DataFrame:
        return with_column_exprs(
            df, {name: f"IF(_sampled, {quote(name)}, NULL)" for name in columns}
        )

    recoded_reports = reports._replace(
        accidents=recode_label(reports.accidents, SEVERITY, SEVERITY_LABELS)
    )
    joined_df = join_reports(
        recoded_reports,
        accidents_first=True,
        between=lambda df: nullify_unsampled(
            df.selectExpr("*", f"{is_sampled} AS _sampled"), payload_columns
        ),
    )
    materialized_df = materialize(
        nullify_unsampled(joined_df, set(joined_df.columns)), "balanced-sample"
    )
    return materialized_df.filter("_sampled").drop("_sampled"), materialized_df.count()


def _get_sampling_fractions(design: StudyDesign) -> dict[int, float]:
    return {FATAL: 1.0, NONFATAL: design.nonfatal_fraction}


def _validate_feature_values(df: DataFrame, features: list[str]) -> None:
    counts_df = df.selectExpr(
        "count(*)", *(f"count_if({quote(name)} >= 0)" for name in features)
    )
    n_rows, *valid_counts = counts_df.first()
    if n_rows and (
        invalid_features := [
            name for name, count in zip(features, valid_counts) if not count
        ]
    ):
        raise ValueError(
            f"{', '.join(invalid_features)} is null or negative in every sampled row, and naive Bayes "
            "takes neither; shift it to non-negative values or choose other features"
        )


@dataclass(frozen=True)
class ModelTable:
    """The cleaned sample: keys, `label`, one column per feature and `split`.

    `left_out` holds rows that still have null or negative features after cleaning. `audit` reports
    how many missing-value codes remain in each feature after imputation.
    """

    rows: DataFrame
    left_out: DataFrame
    audit: DataFrame
    design: StudyDesign

    @classmethod
    def of(cls, sample_df: DataFrame, design: StudyDesign = STANDARD) -> "ModelTable":
        """Impute missing codes with sample modes, collapse detail codes and split by row.

        Raises ValueError if a non-standard feature is null or negative in every row.
        """
        features = design.features
        selected_df = sample_df.selectExpr(*JOINED_KEY, "label", *map(quote, features))
        raw_df = materialize(
            train_test_split(
                selected_df, JOINED_KEY, design.train_share, design.split_seed
            ),
            "sample",
        )
        profile_df = profile_columns(raw_df, features)
        profile_rows = profile_df.collect()
        imputed_df = replace_sentinels(
            raw_df, {row.feature: row.mode_value for row in profile_rows}
        )
        cleaned_df = collapse_codes(imputed_df, design.collapsed_features)
        if custom_features := [name for name in features if name not in FEATURES]:
            _validate_feature_values(cleaned_df, custom_features)
        is_valid = " AND ".join(f"{quote(feature)} >= 0" for feature in features)
        return cls(
            rows=cleaned_df.filter(is_valid),
            left_out=cleaned_df.filter(f"({is_valid}) IS NOT TRUE"),
            audit=audit_sentinels(
                create_local_df(raw_df.sparkSession, profile_rows, profile_df.schema)
            ),
            design=design,
        )

    @cached_property
    def training(self) -> TrainingSet:
        return TrainingSet.of(self.rows.filter(IS_TRAIN), self.design.features)

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(IS_TEST).drop("split")


def measure_leakage(df: DataFrame) -> DataFrame:
    """Count test rows per label whose accident is also in the train split, without a join."""
    accident_counts = summarize(
        df,
        ACCIDENT_KEY,
        *(
            f"count_if({IS_TRAIN} AND label = {label}) AS train_{label}"
            for label in LABELS
        ),
        *(
            f"count_if({IS_TEST} AND label = {label}) AS test_{label}"
            for label in LABELS
        ),
    )
    has_train_rows = "train_0 + train_1 > 0"
    label_stats_expr = explode_rows(
        ["label", "train_rows", "test_rows", "leaked_rows", "leaked_accidents"],
        (
            (
                str(label),
                total(f"train_{label}"),
                total(f"test_{label}"),
                total(f"test_{label}", has_train_rows),
                f"count_if({has_train_rows} AND test_{label} > 0)",
            )
            for label in LABELS
        ),
    )
    return accident_counts.selectExpr(label_stats_expr).selectExpr(
        "*", "try_divide(leaked_rows, test_rows) AS leaked_share"
    )
