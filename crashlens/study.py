"""End-to-end severity study, from three CSV files to a comparison of five classifiers."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.balanced import ModelTable, materialize_sample_with_count
from crashlens.design import STANDARD, StudyDesign
from crashlens.functions.sql import literal, quote
from crashlens.functions.vectors import assemble_features
from crashlens.models import clustering, rules
from crashlens.models.classifiers import (
    Classifier,
    compare_models,
    fit_all,
    predict_all,
)
from crashlens.models.training import TrainingSet
from crashlens.models.trees import TreeModel
from crashlens.operators.evaluation import STUDY_METRICS, confusion_matrix, with_metrics
from crashlens.operators.frames import create_local_df, get_numeric_columns, union_all
from crashlens.operators.ordering import preview
from crashlens.operators.profiling import class_counts
from crashlens.operators.screening import (
    select_by_correlation,
    compute_target_correlation,
)
from crashlens.reporting import log_summary
from crashlens.schema import ACCIDENT_KEY, JOINED_KEY, REPORT_TABLES, Reports, Table
from crashlens.session import map_concurrently, run_concurrently
from crashlens.sources.csv_files import read_report_csv
from crashlens.sources.storage import materialize

EXAMPLE_ROWS = 10


@dataclass(frozen=True)
class StudyReport:
    """The results of a study. The tables are small and already materialized.

    If a class is missing from the training set, `models` and the model result tables are empty.
    """

    row_counts: DataFrame
    class_counts: DataFrame
    correlations: DataFrame
    missing_codes: DataFrame
    comparison: DataFrame
    confusion_matrices: DataFrame
    rules: DataFrame
    examples: DataFrame
    cluster_costs: DataFrame
    cluster_centers: DataFrame
    models: dict[str, Classifier]

    def tables(self) -> dict[str, DataFrame]:
        field_items = (
            (field.name, getattr(self, field.name)) for field in fields(self)
        )
        return {
            name: value for name, value in field_items if isinstance(value, DataFrame)
        }

    def save(self, folder: str) -> None:
        """Write each table to `<folder>/<name>` as Parquet, failing if the path already exists."""
        for name, table in self.tables().items():
            table.coalesce(1).write.parquet(f"{folder}/{name}")


def run_study(
    spark: SparkSession,
    accidents_csv: str,
    vehicles_csv: str,
    casualties_csv: str,
    design: StudyDesign = STANDARD,
    **csv_options,
) -> StudyReport:
    """Run the study on three CSV files, directories or globs, passing `csv_options` to `read_csv`.

    Each input is parsed once and materialized as Parquet, so later steps read only what they need.
    """
    paths = dict(zip(Reports._fields, (accidents_csv, vehicles_csv, casualties_csv)))

    def load_table(table: Table) -> DataFrame:
        df = read_report_csv(spark, paths[table.name], table, **csv_options)
        return materialize(_select_key_and_numeric_columns(df), table.name)

    return run_study_on_reports(
        Reports(*map_concurrently(spark, load_table, REPORT_TABLES)), design
    )


def run_study_on_reports(
    reports: Reports, design: StudyDesign = STANDARD
) -> StudyReport:
    """Run the study on three DataFrames and log each result."""
    spark = reports.accidents.sparkSession
    sample, n_joined = materialize_sample_with_count(
        Reports(*map(_select_key_and_numeric_columns, reports)), design
    )
    table = ModelTable.of(sample, design)
    training = table.training
    results = run_concurrently(
        spark,
        lambda: _describe_data(n_joined, sample, table),
        lambda: _run_classification(table, training),
        lambda: _run_clustering(training, design),
    )
    return StudyReport(
        **{name: value for result in results for name, value in result.items()}
    )


def _select_key_and_numeric_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(*ACCIDENT_KEY, *map(quote, get_numeric_columns(df)))


def _describe_data(n_joined: int, sample: DataFrame, table: ModelTable) -> dict:
    stage_counts = [("joined", n_joined), ("left_out", table.left_out.count())]
    row_counts = create_local_df(
        sample.sparkSession, stage_counts, "stage string, n_rows bigint"
    )
    correlations = select_by_correlation(
        compute_target_correlation(sample), table.design.correlation_threshold
    )
    return {
        "row_counts": log_summary(
            "Rows joined, and sampled rows left out as unusable", row_counts
        ),
        "class_counts": log_summary(
            "Rows per label after rebalancing", class_counts(sample)
        ),
        "correlations": log_summary(
            "Correlation with the label",
            correlations,
            lambda row: -abs(row.correlation or 0),
        ),
        "missing_codes": log_summary(
            "Missing codes before and after imputation", table.audit
        ),
    }


def _run_classification(table: ModelTable, training: TrainingSet) -> dict:
    models = fit_all(training)
    counts = compare_models(models, training.n_rows, table.test)
    comparison = log_summary(
        "Classifiers on the test rows",
        with_metrics(counts, *STUDY_METRICS),
        lambda row: -row.auc,
    )
    confusion_matrices = confusion_matrix(comparison, ["model"])
    rule_tables = (
        rules.build_rule_table(model, table.rows).selectExpr(
            f"{literal(name)} AS model", "*"
        )
        for name, model in models.items()
        if isinstance(model, TreeModel)
    )
    empty_rules_df = create_local_df(
        table.rows.sparkSession, [], f"model string, {rules.RULES_DDL}"
    )
    rules_df = union_all(empty_rules_df, *rule_tables).drop(
        "node_id", "lower_bounds", "upper_bounds"
    )
    preview_df = preview(
        table.test, [*JOINED_KEY, "label", *training.features], EXAMPLE_ROWS
    )
    examples = predict_all(models, preview_df).selectExpr(
        *JOINED_KEY,
        "label",
        *models,
        f"{assemble_features(training.features)} AS features",
    )
    return {
        "models": models,
        "comparison": comparison,
        "confusion_matrices": log_summary("Confusion matrices", confusion_matrices),
        "rules": log_summary("Rules of the tree and the forest", rules_df),
        "examples": log_summary("Example predictions", examples),
    }


def _run_clustering(training: TrainingSet, design: StudyDesign) -> dict:
    centers = clustering.fit_kmeans(training, design.clusters, design.cluster_seed)
    clusters = clustering.describe_clusters(centers, training.patterns, "n_rows")
    coordinates = clustering.center_coordinates(
        clusters, design.features, design.anomaly_bound
    )
    return {
        "cluster_costs": log_summary(
            "Within-cluster sum of squared errors", clusters.drop("center")
        ),
        "cluster_centers": log_summary(
            "Cluster centres", coordinates.drop("n_rows", "cost")
        ),
    }
