"""Champion/challenger promotion: retrain on a new delivery and promote only a better model."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from crashlens.datasets.population import Population, split_casualties
from crashlens.functions.sql import literal
from crashlens.models.classifiers import Classifier, compare_models, fit_all
from crashlens.models.scorer import Scorer
from crashlens.operators.evaluation import CONFUSION_CELLS, with_metrics
from crashlens.operators.frames import create_local_df, union_all
from crashlens.operators.sampling import IS_TEST, IS_TRAIN
from crashlens.plans.inputs import (
    load_delivered_reports,
    read_patterns,
    get_scorer_path,
    load_or_fit_scorer,
)
from crashlens.reporting import log_finding
from crashlens.session import run_concurrently
from crashlens.sources.storage import exists, get_folder_for_inputs
from crashlens.sources.tables import read_csv_lines, read_reports

IN_SERVICE = "in_service"

_COUNTS_DDL = f"model string, train_rows bigint, {', '.join(f'{cell} bigint' for cell in CONFUSION_CELLS)}"


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Retrain with a new delivery and save the model that performs best on its held-out accidents.

    The champion is the scorer at the path `model`, by default the one `population_scores` uses.
    Five challengers are fitted on the stored and delivered training rows, and must beat its
    balanced accuracy to be `chosen`. The job logs the winner's path: pass it as `model` to score
    later deliveries, or to use it as the champion in the next promotion run.
    """
    model = model or get_scorer_path(spark, data_dir, folder)
    delivery_folder = get_folder_for_inputs(
        spark, folder, read_csv_lines(spark, data_dir)
    )
    delivery_df = split_casualties(
        load_delivered_reports(spark, data_dir, delivery_folder)
    )
    stored, delivered = run_concurrently(
        spark,
        lambda: read_patterns(spark, data_dir),
        lambda: Population.by_pattern(delivery_df),
    )
    champion = load_or_fit_scorer(spark, model, lambda: stored.scorer)
    combined = replace(
        stored, raw=union_all(stored.raw, delivered.raw).filter(IS_TRAIN)
    )
    challengers = fit_all(combined.training(), balanced=True)

    counts = [
        *_evaluate_models(champion, {IN_SERVICE: champion.model}, delivered),
        *_evaluate_models(combined.scorer, challengers, delivered),
    ]
    metrics_df = with_metrics(
        create_local_df(spark, counts, _COUNTS_DDL), "balanced_accuracy"
    )
    winner_name = min(metrics_df.collect(), key=_promotion_sort_key).model

    inputs = (*read_reports(spark, data_dir), Scorer.stored(spark, model))
    path = f"{get_folder_for_inputs(spark, delivery_folder, *inputs)}/chosen"
    if not exists(spark, path):
        winner = (
            champion
            if winner_name == IN_SERVICE
            else combined.scorer.using(challengers[winner_name])
        )
        winner.save(spark, path)
    log_finding(f"Chose {winner_name}, stored at {path}")
    return metrics_df.selectExpr("*", f"model = {literal(winner_name)} AS chosen")


def _evaluate_models(
    scorer: Scorer, models: dict[str, Classifier], delivered: Population
) -> list[tuple]:
    """Return each model's training row count and confusion counts (zero if no test rows exist)."""
    test_df = scorer.clean(delivered.raw.filter(IS_TEST))
    train_rows = scorer.totals.n_rows
    counts_df = compare_models(models, train_rows, test_df, delivered.weight).select(
        "model", *CONFUSION_CELLS
    )
    counts_by_model = {name: cells for name, *cells in counts_df.collect()}
    return [
        (name, train_rows, *counts_by_model.get(name, [0] * len(CONFUSION_CELLS)))
        for name in models
    ]


def _promotion_sort_key(row: Row) -> tuple:
    return -(row.balanced_accuracy or 0), row.model != IN_SERVICE, row.model
