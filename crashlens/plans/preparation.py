"""Jobs that join, label, sample and clean the reports."""

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import (
    ACCIDENT_FEATURES,
    CASUALTY_COLUMNS,
    join_latest_versions,
    join_reports,
    join_vehicles,
    join_labelled_casualties,
)
from crashlens.datasets.population import Population
from crashlens.design import FEATURES, PRESENCE_CODES, SEVERITY, SEVERITY_LABELS
from crashlens.operators import cleaning
from crashlens.operators.profiling import class_counts
from crashlens.plans.inputs import (
    CANDIDATE_FEATURES,
    PACKED_FEATURES,
    read_model_table,
    read_sample,
    read_split,
)
from crashlens.reporting import log_finding, log_summary
from crashlens.schema import ACCIDENT_KEY, ACCIDENTS, JOINED_KEY, VEHICLE_KEY, VEHICLES
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_reports, read_table


def _read_vehicles_in_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_vehicles(
        *(read_table(spark, data_dir, table) for table in (ACCIDENTS, VEHICLES))
    )


def accident_vehicle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accident severity and features to vehicles, including vehicles with no casualties."""
    joined_df = _read_vehicles_in_accidents(spark, data_dir)
    return joined_df.selectExpr(*VEHICLE_KEY, SEVERITY, "vehicle_type", *FEATURES)


def casualty_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three tables into one row per casualty, with severity and the raw features."""
    return join_reports(read_reports(spark, data_dir)).selectExpr(*CASUALTY_COLUMNS)


def current_casualty_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join only the latest version of each report, so that resent reports do not cause fan-out."""
    return join_latest_versions(read_reports(spark, data_dir)).selectExpr(
        *CASUALTY_COLUMNS,
        "accident_received_at",
        "vehicle_received_at",
        "received_at AS casualty_received_at",
    )


def severity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each accident's severity to the label and keep only its key and numeric columns.

    Severity 1 maps to 0 (fatal), and 2 and 3 map to 1. Other values are unchanged.
    """
    accidents_df = read_table(spark, data_dir, ACCIDENTS)
    return cleaning.recode_label(accidents_df, SEVERITY, SEVERITY_LABELS).selectExpr(
        *ACCIDENT_KEY,
        "label",
        *(name for name in CANDIDATE_FEATURES if name in ACCIDENTS.fields),
    )


def fatal_casualties(
    spark: SparkSession, data_dir: str, condition: str = "label = 0"
) -> DataFrame:
    """Return the casualties that match a SQL `condition`, by default those in fatal accidents.

    The condition may reference `label` and any other column of the three tables.
    """
    return (
        join_labelled_casualties(read_reports(spark, data_dir), accidents_first=True)
        .filter(condition)
        .selectExpr(
            *JOINED_KEY,
            "label",
            "accident_date",
            "police_force",
            "speed_limit",
            "vehicle_type",
            "casualty_class",
            "age_of_casualty",
        )
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing code in each coded vehicle column with that column's mode.

    The missing code (-1) and null are included when computing the mode. If the mode is -1, the
    column is unchanged; if it is null, -1 becomes null. Existing nulls are not imputed.
    """
    vehicles_df = read_table(spark, data_dir, VEHICLES).drop("received_at")
    return cleaning.impute_mode(vehicles_df, VEHICLES.coded_columns)


def impute_mode_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing accident features with the mode for the same police force.

    Roads and speed limits differ by area, so the mode of a force's known values is a better
    estimate than the national mode. `n_imputed` counts the values replaced in each row.
    """
    accidents_df = read_table(spark, data_dir, ACCIDENTS).selectExpr(
        *ACCIDENT_KEY, "police_force", *ACCIDENT_FEATURES
    )
    return cleaning.impute_mode_by_group(
        accidents_df, ACCIDENT_FEATURES, "police_force"
    )


def collapse_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse four coded columns into presence flags for every vehicle in an accident."""
    codes_df = _read_vehicles_in_accidents(spark, data_dir).select(
        *VEHICLE_KEY, *PRESENCE_CODES
    )
    return cleaning.collapse_codes(codes_df, PRESENCE_CODES)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance by downsampling: keep every casualty of a fatal accident and 2% of the others."""
    sample_df = read_sample(spark, data_dir).selectExpr(
        *JOINED_KEY, "label", *CANDIDATE_FEATURES
    )
    materialized_df = materialize(sample_df, "balanced-sample")
    log_summary("Rows per label after rebalancing", class_counts(materialized_df))
    return materialized_df


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned feature vectors from the balanced sample, split 70/30 by casualty.

    Missing codes are imputed with the sample's mode and detailed codes become presence flags.
    Rows that still have a null or negative feature are dropped, as naive Bayes rejects them.
    """
    table = read_model_table(spark, data_dir)
    log_summary("Missing codes before and after imputation", table.audit)
    log_finding(
        f"Rows left out for a null or negative feature: {table.left_out.count()}"
    )
    return table.rows.selectExpr(*JOINED_KEY, "label", PACKED_FEATURES, "split")


def full_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned feature vectors for all labelled casualties, split 70/30 by accident.

    Imputation values come from the training split only, to avoid leakage from the test split.
    """
    extra_columns = ("police_force", "accident_year")
    population = Population.by_casualty(read_split(spark, data_dir), *extra_columns)
    return population.rows.selectExpr(
        *JOINED_KEY, *extra_columns, "label", PACKED_FEATURES, "split"
    )
