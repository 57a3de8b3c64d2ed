"""Data profiling jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import join_reports
from crashlens.design import FEATURES, SEVERITY, SEVERITY_LABELS
from crashlens.functions.sql import literal
from crashlens.operators import profiling, sketches
from crashlens.operators.cleaning import recode_label
from crashlens.operators.frames import count_patterns, union_all
from crashlens.operators.ordering import rank_by_frequency
from crashlens.plans.inputs import read_labelled, read_sample
from crashlens.schema import Table, report_columns
from crashlens.sources.tables import read_codebook, read_reports

WIDE_NUMERIC_COLUMNS = (
    "longitude",
    "latitude",
    "speed_limit",
    "age_of_driver",
    "engine_capacity_cc",
    "age_of_vehicle",
    "age_of_casualty",
)
KEY_AND_AREA_COLUMNS = (
    "accident_index",
    "lsoa_of_accident_location",
    "local_authority_highway",
)


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    describe: Callable[[DataFrame, Table], DataFrame],
) -> DataFrame:
    return union_all(
        *(
            describe(df, table).selectExpr(f"{literal(table.name)} AS table_name", "*")
            for table, df in read_reports(spark, data_dir).by_table()
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined rows per label, with the sampling fraction that would balance the classes.

    Unmapped severities are listed under their original value, to show which rows labelling
    would drop.
    """
    joined_df = recode_label(
        join_reports(read_reports(spark, data_dir)), SEVERITY, SEVERITY_LABELS
    )
    fatal_count = "sum(IF(label = 0, n_rows, 0)) OVER ()"
    return count_patterns(joined_df, ["label"]).selectExpr(
        "row_number() OVER (ORDER BY n_rows DESC, label) AS frequency_rank",
        "label",
        "n_rows",
        "sum(n_rows) OVER () AS total_rows",
        "n_rows / sum(n_rows) OVER () AS share",
        f"IF(label IN (0, 1), least(1D, {fatal_count} / n_rows), NULL) AS balancing_fraction",
    )


def sample_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per label after rebalancing, largest class first."""
    return profiling.class_counts(read_sample(spark, data_dir))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each coded column of the joined table and rank them by frequency."""
    joined_df = join_reports(read_reports(spark, data_dir))
    counts_df = profiling.value_counts(joined_df, report_columns("int"))
    ranked_df = rank_by_frequency(counts_df, "code", by=["feature"])
    return ranked_df.select("feature", "frequency_rank", "code", "n_rows")


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coded column's mode, both including and excluding missing values."""
    profiles_df = _for_each_table(
        spark,
        data_dir,
        lambda df, table: profiling.profile_columns(df, table.coded_columns),
    )
    return profiles_df.drop("n_rows", "missing_rows", "null_rows")


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each joined column whether mode imputation would remove all missing codes."""
    joined_df = join_reports(read_reports(spark, data_dir))
    return profiling.audit_sentinels(
        profiling.profile_columns(joined_df, report_columns("int"))
    )


def feature_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate feature codes against the label, with fatal shares and codebook meanings."""
    counts_df = profiling.label_counts(read_labelled(spark, data_dir), FEATURES)
    codebook_df = read_codebook(spark, data_dir).withColumnRenamed(
        "field_name", "feature"
    )
    return counts_df.join(codebook_df, ["feature", "code"], "left").selectExpr(
        "feature",
        "code",
        "meaning",
        "fatal_rows",
        "nonfatal_rows",
        "fatal_rows / (fatal_rows + nonfatal_rows) AS fatal_share",
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish keys and free text from codes."""
    return _for_each_table(
        spark,
        data_dir,
        lambda df, table: sketches.estimate_distinct_counts(df, list(table.fields)),
    )


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 100 quantile bins per wide-range numeric column, for tree splits."""
    joined_df = join_reports(read_reports(spark, data_dir))
    return sketches.estimate_percentiles(joined_df, WIDE_NUMERIC_COLUMNS)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and areas that account for at least 0.2% of a table and would skew a join."""

    def find_hot_keys(df: DataFrame, table: Table) -> DataFrame:
        columns = [name for name in KEY_AND_AREA_COLUMNS if name in table.fields]
        return sketches.find_frequent_values(df, columns)

    return _for_each_table(spark, data_dir, find_hot_keys)
