"""Streaming inference for feature rows and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.models.bundle import Bundle
from marquee.models.forest import Forest
from marquee.operators.columns import MissingColumnError, require_columns
from marquee.plans.requests import score_requests, rejected_requests
from marquee.plans.stores import STORE_FEATURES
from marquee.sources.folders import scratch_tables
from marquee.sources.stored import Load, StoredTable
from marquee.streaming.sinks import RunningJob, for_each_load


def start_band_scoring(
    rows: DataFrame, model_dir: str, output: str, every: str | None = None
) -> RunningJob:
    """Append each row's `predicted_band` and non-feature columns to the `predictions` table.

    Each micro-batch uses batch inference, so there is no limit on model size.
    """
    forest = Bundle.load(rows.sparkSession, model_dir).forest
    path = f"{output}/predictions"

    def score_batch(batch_df: DataFrame, load: Load) -> None:
        with scratch_tables() as materialize:
            predictions = forest.predict(batch_df, "predicted_band", materialize).drop(
                *forest.inputs.columns
            )
            StoredTable(batch_df.sparkSession, path).append(predictions, load)

    query = for_each_load(
        require_columns(rows, forest.inputs.columns), output, score_batch, every
    )
    return RunningJob([query], StoredTable(rows.sparkSession, path).read)


def process_request_batch(
    requests: DataFrame, load: Load, forest: Forest, output: str
) -> None:
    """Score the requests in one micro-batch that have no stored response yet.

    The `answers` table is committed last, so a retry after a partial failure sees the same requests as new.
    """
    answers_table = StoredTable(requests.sparkSession, f"{output}/answers")
    if answers_table.has_taken(load):
        return
    new_requests = answers_table.unseen(
        requests.dropDuplicates(["request_id"]), "request_id"
    )
    with scratch_tables() as materialize:
        responses = materialize(
            score_requests(new_requests, forest, materialize), "answers"
        )
        StoredTable(requests.sparkSession, f"{output}/quarantine").append(
            rejected_requests(requests, responses), load
        )
        answers_table.append(responses, load)


def start_request_scoring(
    requests: DataFrame, model_dir: str, output: str, every: str | None = None
) -> RunningJob:
    """Write one response per distinct `request_id` to `answers`. Rejected requests also go to `quarantine`."""
    spark = requests.sparkSession
    forest = Bundle.load(spark, model_dir).forest
    if missing_features := [
        name for name in forest.inputs.columns if name not in STORE_FEATURES
    ]:
        raise MissingColumnError(
            f"Requests do not provide the model inputs {', '.join(missing_features)}"
        )
    query = for_each_load(
        requests,
        output,
        lambda batch_df, load: process_request_batch(batch_df, load, forest, output),
        every,
    )
    return RunningJob([query], StoredTable(spark, f"{output}/answers").read)
