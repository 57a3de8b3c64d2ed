"""Streaming report metrics. State size grows with the number of months and codes, not rows."""

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import ACCIDENT_FEATURES, label_accidents
from crashlens.functions.dates import parse_date, format_month
from crashlens.operators.frames import with_column_exprs, summarize
from crashlens.operators.profiling import profile_counts, value_counts
from crashlens.operators.screening import correlate_moments, compute_label_moments
from crashlens.schema import ACCIDENTS, VEHICLES
from crashlens.sources.storage import new_shared_path
from crashlens.streaming.feeds import read_table_stream
from crashlens.streaming.job import StreamJob, summary_job

LATENESS_THRESHOLD_DAYS = 60


def class_counts_job(accidents: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts total and late-arriving reports by accident month and label."""
    labelled_df = (
        label_accidents(accidents)
        .selectExpr(
            "label", "received_at", f"{parse_date('accident_date')} AS happened_on"
        )
        .filter("happened_on IS NOT NULL")
        .selectExpr("*", f"{format_month('happened_on')} AS accident_month")
    )
    counts_df = summarize(
        labelled_df,
        ["accident_month", "label"],
        "count(*) AS n_rows",
        f"count_if(datediff(date(received_at), happened_on) > {LATENESS_THRESHOLD_DAYS}) AS late_rows",
    )
    return summary_job(counts_df, folder)


def column_modes_job(vehicles: DataFrame, folder: str) -> StreamJob:
    """Build a job that profiles each coded column by month received.

    The profile contains counts of missing codes and nulls, and the mode of the non-missing values.
    """
    with_month_df = vehicles.selectExpr(
        "*", "trunc(date(received_at), 'month') AS received_month"
    )

    def build_profile(counts_df: DataFrame) -> DataFrame:
        profile_df = profile_counts(counts_df, ["received_month"]).select(
            "received_month",
            "feature",
            "n_rows",
            "missing_rows",
            "null_rows",
            "known_mode",
        )
        return with_column_exprs(
            profile_df, {"received_month": format_month("received_month")}
        )

    counts_df = value_counts(with_month_df, VEHICLES.coded_columns, ["received_month"])
    return summary_job(counts_df, folder, build_profile)


def target_correlation_job(accidents: DataFrame, folder: str) -> StreamJob:
    """Build a job that correlates each accident feature with the label using running moments."""

    def compute_correlations(moments_df: DataFrame) -> DataFrame:
        return correlate_moments(moments_df).select("feature", "n_rows", "correlation")

    moments_df = compute_label_moments(label_accidents(accidents), ACCIDENT_FEATURES)
    return summary_job(moments_df, folder, compute_correlations)


def stream_class_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain running counts of fatal and non-fatal reports per month, including late arrivals.

    `late_rows` counts reports received more than `LATENESS_THRESHOLD_DAYS` after the accident,
    which indicates how long a month's counts take to stabilize. Reports without a label or a valid
    date are excluded.
    """
    stream_df = read_table_stream(spark, data_dir, ACCIDENTS)
    folder = folder or new_shared_path(spark, "class-counts")
    return class_counts_job(stream_df, folder).drain()


def stream_column_modes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Monitor vehicle reports by month for missing codes and drift in the imputation values."""
    stream_df = read_table_stream(spark, data_dir, VEHICLES)
    folder = folder or new_shared_path(spark, "column-modes")
    return column_modes_job(stream_df, folder).drain()


def stream_target_correlation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update each accident feature's correlation with the label."""
    stream_df = read_table_stream(spark, data_dir, ACCIDENTS)
    folder = folder or new_shared_path(spark, "correlations")
    return target_correlation_job(stream_df, folder).drain()
