"""Jobs that score individual casualties with the naive Bayes model fitted on all training rows."""

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import CASUALTY_COLUMNS, join_reports
from crashlens.datasets.population import Population
from crashlens.design import FEATURES, SEVERITY
from crashlens.models.scorer import Scorer
from crashlens.operators.ordering import preview
from crashlens.operators.profiling import compare_distributions
from crashlens.operators.sampling import IS_TEST
from crashlens.plans.inputs import (
    PACKED_FEATURES,
    fit_scorer,
    load_delivered_reports,
    read_split,
    get_scorer_path,
    load_or_fit_scorer,
)
from crashlens.schema import JOINED_KEY
from crashlens.session import run_concurrently
from crashlens.sources.storage import (
    get_folder_for_inputs,
    new_shared_path,
    write_once_and_read,
)
from crashlens.sources.tables import read_csv_lines, read_reports

_SCORE_COLUMNS = ("p_nonfatal", "prediction")


def population_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Save the model and use the saved copy to write scores for every labelled casualty.

    If a model already exists at the path `model`, it is reused without refitting.
    """
    model = model or get_scorer_path(spark, data_dir, folder)
    population = Population.by_casualty(read_split(spark, data_dir), "police_force")
    scorer = load_or_fit_scorer(spark, model, lambda: population.scorer)
    inputs = (*read_reports(spark, data_dir), Scorer.stored(spark, model))
    scores_df = scorer.score(population.raw).selectExpr(
        *JOINED_KEY, "police_force", "label", "split", *_SCORE_COLUMNS
    )
    return write_once_and_read(
        scores_df, f"{get_folder_for_inputs(spark, folder, *inputs)}/scores"
    )


def riskiest_casualties(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` held-out casualties by predicted probability of a fatal accident."""
    scored_df = Population.by_casualty(read_split(spark, data_dir)).scored()
    test_df = scored_df.filter(IS_TEST).selectExpr(
        *JOINED_KEY, "label", PACKED_FEATURES, *_SCORE_COLUMNS
    )
    return preview(test_df, ["p_nonfatal", *JOINED_KEY, "label", "features"], n)


def score_new_delivery(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write scores for newly delivered casualties, using the saved model fitted on earlier years.

    A model is fitted only if none exists at the path `model`, by default once per `folder` and
    version of the stored tables. In `folder`, tables are stored per delivery and scores per model.
    """
    model = model or get_scorer_path(spark, data_dir, folder)
    delivery_folder = get_folder_for_inputs(
        spark, folder, read_csv_lines(spark, data_dir)
    )
    scorer, delivered_reports = run_concurrently(
        spark,
        lambda: load_or_fit_scorer(spark, model, lambda: fit_scorer(spark, data_dir)),
        lambda: load_delivered_reports(spark, data_dir, delivery_folder),
    )
    scores_df = scorer.score(
        join_reports(delivered_reports).selectExpr(*CASUALTY_COLUMNS)
    ).selectExpr(*JOINED_KEY, SEVERITY, PACKED_FEATURES, *_SCORE_COLUMNS)
    return write_once_and_read(
        scores_df,
        f"{get_folder_for_inputs(spark, delivery_folder, Scorer.stored(spark, model))}/scores",
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a delivery's raw feature drift against stored data, before relying on its scores."""
    stored_df = join_reports(read_reports(spark, data_dir))
    delivered_df = join_reports(
        load_delivered_reports(spark, data_dir, new_shared_path(spark, "delivery"))
    )
    return compare_distributions(stored_df, delivered_df, FEATURES).withColumnsRenamed(
        {"old_rows": "stored_rows", "new_rows": "delivered_rows"}
    )
