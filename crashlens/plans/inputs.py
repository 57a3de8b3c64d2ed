"""Model inputs shared by several jobs, built from a folder of stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.balanced import ModelTable, sample_balanced_casualties
from crashlens.datasets.joined import join_labelled_casualties
from crashlens.datasets.population import Population, split_casualties
from crashlens.design import FEATURES, SEVERITY
from crashlens.functions.vectors import assemble_features
from crashlens.models.scorer import Scorer
from crashlens.operators.sampling import IS_TRAIN
from crashlens.schema import Reports, report_columns
from crashlens.sources.deliveries import load_delivery, read_loaded_reports
from crashlens.sources.storage import exists, get_folder_for_inputs
from crashlens.sources.tables import read_csv_lines, read_reports

PACKED_FEATURES = f"{assemble_features(FEATURES)} AS features"

# All numeric report columns, excluding the keys and the target.
CANDIDATE_FEATURES = [
    name for name in report_columns("int", "double") if name != SEVERITY
]


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_labelled_casualties(read_reports(spark, data_dir))


def read_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_casualties(read_reports(spark, data_dir))


def read_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_balanced_casualties(read_reports(spark, data_dir))


def read_model_table(spark: SparkSession, data_dir: str) -> ModelTable:
    return ModelTable.of(read_sample(spark, data_dir))


def read_patterns(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> Population:
    return Population.by_pattern(read_split(spark, data_dir), *extra_columns)


def load_delivered_reports(spark: SparkSession, data_dir: str, folder: str) -> Reports:
    """Write the delivered lines to three typed tables and a quarantine, and return the tables."""
    load_delivery(read_csv_lines(spark, data_dir), folder)
    return read_loaded_reports(spark, folder)


def fit_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return Scorer.fit(read_split(spark, data_dir).filter(IS_TRAIN))


def get_scorer_path(spark: SparkSession, data_dir: str, folder: str | None) -> str:
    """Return the scorer path for these stored tables, shared by jobs that use the same `folder`."""
    return (
        f"{get_folder_for_inputs(spark, folder, *read_reports(spark, data_dir))}/scorer"
    )


def load_or_fit_scorer(
    spark: SparkSession, path: str, fit: Callable[[], Scorer]
) -> Scorer:
    """Load the scorer at `path`, fitting and saving it first if it does not exist."""
    if not exists(spark, path):
        fit().save(spark, path)
    return Scorer.load(spark, path)
