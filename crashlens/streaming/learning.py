"""Incremental model training and scoring on the casualty stream.

Each micro-batch is joined with the `StoredReports` partitions that contain its keys. This is a
batch join, so it gets the same skew handling and needs no streaming state.
"""

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import join_reports, join_labelled_casualties
from crashlens.design import FEATURES, PRESENCE_CODES
from crashlens.models.naive_bayes import (
    PARAMETERS_DDL,
    ClassTotals,
    NaiveBayes,
    compute_class_totals,
)
from crashlens.models.scorer import Scorer
from crashlens.operators.cleaning import collapse_codes
from crashlens.operators.frames import create_local_df
from crashlens.plans.inputs import fit_scorer, load_or_fit_scorer
from crashlens.schema import ACCIDENTS, CASUALTIES, JOINED_KEY, VEHICLE_KEY, VEHICLES
from crashlens.session import run_concurrently
from crashlens.sources.storage import get_folder_for_inputs, new_shared_path
from crashlens.sources.tables import read_table
from crashlens.streaming.feeds import read_table_stream
from crashlens.streaming.job import BatchTable, StreamJob
from crashlens.streaming.stored import StoredReports

_SCORES_DDL = (
    "accident_index string, vehicle_reference bigint, casualty_reference bigint, "
    "received_at timestamp_ntz, p_nonfatal double, prediction int"
)


def naive_bayes_update_job(
    stream_df: DataFrame, stored_reports: StoredReports, folder: str
) -> StreamJob:
    """Build a job that adds each batch's class totals to the model saved in `<folder>/model`.

    Casualties with a null or negative feature are skipped, as imputed values would keep changing.
    """
    spark = stream_df.sparkSession
    model_table = BatchTable(spark, f"{folder}/model", PARAMETERS_DDL)

    def update_model(casualties: DataFrame, batch_id: int) -> None:
        if batch_id in model_table.batch_ids():
            return
        labelled_df = join_labelled_casualties(
            stored_reports.around(casualties), skew=stored_reports.skew
        )
        valid_df = labelled_df.filter(
            " AND ".join(f"{feature} >= 0" for feature in FEATURES)
        )
        batch_totals = compute_class_totals(
            collapse_codes(valid_df, PRESENCE_CODES), FEATURES
        )
        previous_totals = ClassTotals.from_parameters(
            FEATURES, model_table.read_latest().collect()
        )
        parameters = NaiveBayes(previous_totals + batch_totals).parameters()
        model_table.write(
            create_local_df(spark, parameters, PARAMETERS_DDL).coalesce(1), batch_id
        )

    writer = stream_df.select(*VEHICLE_KEY).writeStream.foreachBatch(update_model)
    return StreamJob(
        spark,
        folder,
        writer,
        lambda: model_table.read_latest().filter("class_rows > 0"),
    )


def scoring_job(
    stream_df: DataFrame, stored_reports: StoredReports, scorer: Scorer, folder: str
) -> StreamJob:
    """Build a job that scores incoming casualties and appends the results to `<folder>/scores`."""
    spark = stream_df.sparkSession
    scores_table = BatchTable(spark, f"{folder}/scores", _SCORES_DDL)
    passthrough_columns = (*JOINED_KEY, "received_at")

    def score_batch(casualties: DataFrame, batch_id: int) -> None:
        joined_df = join_reports(
            stored_reports.around(casualties), skew=stored_reports.skew
        )
        scores_table.write(
            scorer.score(joined_df).select(
                *passthrough_columns, "p_nonfatal", "prediction"
            ),
            batch_id,
        )

    writer = stream_df.select(*passthrough_columns).writeStream.foreachBatch(
        score_batch
    )
    return StreamJob(spark, folder, writer, scores_table.read_all)


def _prepare_stored_reports(
    spark: SparkSession, data_dir: str, folder: str
) -> StoredReports:
    report_dfs = [read_table(spark, data_dir, table) for table in (ACCIDENTS, VEHICLES)]
    return StoredReports.prepare(
        *report_dfs, get_folder_for_inputs(spark, folder, *report_dfs)
    )


def stream_naive_bayes_update(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update a naive Bayes model with each batch of casualties instead of refitting on history."""
    folder = folder or new_shared_path(spark, "naive-bayes")
    stream_df = read_table_stream(spark, data_dir, CASUALTIES)
    stored_reports = _prepare_stored_reports(spark, data_dir, folder)
    return naive_bayes_update_job(stream_df, stored_reports, folder).drain()


def stream_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score incoming casualties with a model that is fitted and saved before the stream starts."""
    folder = folder or new_shared_path(spark, "scoring")
    scorer, stored_reports = run_concurrently(
        spark,
        lambda: load_or_fit_scorer(
            spark, f"{folder}/scorer", lambda: fit_scorer(spark, data_dir)
        ),
        lambda: _prepare_stored_reports(spark, data_dir, folder),
    )
    return scoring_job(
        read_table_stream(spark, data_dir, CASUALTIES), stored_reports, scorer, folder
    ).drain()
