"""Streaming results are independent of arrival order, micro-batch boundaries and failures right after a commit."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marquee.models.bundle import Bundle
from marquee.models.forest import ForestSettings
from marquee.operators.columns import MissingColumnError
from marquee.plans import stores
from marquee.plans.releases import malformed_dates
from marquee.plans.requests import score_requests
from marquee.plans.talent import PROFILER, ROLE_KEY
from marquee.plans.training import Examples
from marquee.queries import streams
from marquee.queries.common import AS_OF
from marquee.queries.stores import FIRST_TEST_DAY
from marquee.session import MAX_TREE_GROUP_LEAVES_SETTING
from marquee.sources.folders import VersionedFolder
from marquee.sources.inputs import read_stream, read_table, table_path
from marquee.sources.stored import StoredTable
from marquee.streaming import schemas
from marquee.streaming.monitor import start_accuracy_monitor
from marquee.streaming.releases import start_release_ingest, start_role_profiles
from marquee.streaming.scoring import start_band_scoring, start_request_scoring
from marquee.streaming.stores import start_store_features
from tests.support import (
    TINY_FOREST_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    settings,
    write_parquet,
)

NUM_BATCHES = 3


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Replay a table in randomly ordered batches, restarting the job for each, and return the job's output table.

    During the second batch, a failure is injected immediately after every commit to a stored table.
    """
    original_commit = VersionedFolder.commit

    def commit_and_fail(folder, version, manifest):
        original_commit(folder, version, manifest)
        raise InterruptedError("stopped by the test")

    def run(data_dir, table_name, schema, start_job):
        table = pq.read_table(table_path(data_dir, table_name))
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        for batch in range(NUM_BATCHES):
            write_parquet(
                tmp_path / "inbox" / f"{batch}.parquet",
                table.take(shuffled_indices[batch::NUM_BATCHES]),
            )
            monkeypatch.setattr(
                VersionedFolder,
                "commit",
                commit_and_fail if batch == 1 else original_commit,
            )
            job = None
            while job is None:
                try:
                    job = start_job(
                        read_stream(spark, str(tmp_path / "inbox"), schema)
                    ).wait()
                except StreamingQueryException as error:
                    assert "stopped by the test" in str(error)
        return job.read()

    return run


@pytest.fixture(scope="module")
def band_model(spark, small_data, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    examples = Examples.split(
        read_table(spark, small_data, "training_rows"), "example_id"
    )
    examples.bundle(examples.fit(ForestSettings(tree_count=3, max_depth=3))).save(
        spark, model_dir
    )
    return model_dir


def test_release_ingest(spark, odd_data, replay, output):
    price_index_df = read_table(spark, odd_data, "price_index")
    result_df = replay(
        odd_data,
        "releases",
        schemas.RELEASES,
        lambda df: start_release_ingest(df, price_index_df, output),
    )
    columns = [
        "row_id",
        "release_date",
        "cast_1",
        "first_director",
        "adjusted_opening",
        "opening_band",
    ]
    assert_matches_sql(
        result_df.select(columns), streams.STREAM_RELEASE_INGEST_SQL, odd_data
    )
    malformed_df = malformed_dates(read_table(spark, odd_data, "releases"))
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("row_id"),
        malformed_df.select("row_id"),
    )


def test_role_profiles(spark, odd_data, replay, output):
    price_index_df = read_table(spark, odd_data, "price_index")
    start_job = partial(
        start_role_profiles, price_index=price_index_df, as_of=AS_OF, output=output
    )
    result_df = replay(odd_data, "releases", schemas.RELEASES, start_job)
    assert_matches_sql(
        result_df.select(*ROLE_KEY, *PROFILER.measures, "tier"),
        streams.STREAM_ROLE_PROFILES_SQL,
        odd_data,
    )


def test_store_features(spark, odd_data, replay, output):
    result_df = replay(
        odd_data,
        "store_days",
        schemas.STORE_DAYS,
        lambda df: start_store_features(df, output),
    )
    assert_matches_sql(result_df, streams.STREAM_STORE_FEATURES_SQL, odd_data)
    null_key_df = read_table(spark, odd_data, "store_days").where(
        "store_id IS NULL OR sale_date IS NULL"
    )
    assert_rows_equal(
        StoredTable(spark, f"{output}/quarantine").read().select("row_id"),
        null_key_df.select("row_id"),
    )


def test_accuracy_monitor(odd_data, replay, output):
    result_df = replay(
        odd_data,
        "scored_rows",
        schemas.SCORED_ROWS,
        lambda df: start_accuracy_monitor(df, output),
    )
    assert_matches_sql(result_df, streams.STREAM_ACCURACY_MONITOR_SQL, odd_data)


def test_request_scoring(spark, odd_data, replay, output, tmp_path):
    model_dir = str(tmp_path / "model")
    features_df = stores.build_store_features(read_table(spark, odd_data, "store_days"))
    forest = stores.train_sales_model(
        features_df,
        FIRST_TEST_DAY,
        model_dir,
        replace(stores.SALES_FOREST, tree_count=3),
    )
    start_job = partial(start_request_scoring, model_dir=model_dir, output=output)
    result_df = replay(odd_data, "score_requests", schemas.SCORE_REQUESTS, start_job)
    assert_rows_equal(
        result_df, score_requests(read_table(spark, odd_data, "score_requests"), forest)
    )
    rejected_df = StoredTable(spark, f"{output}/quarantine").read()
    assert_rows_equal(
        rejected_df.select("request_id", "status"),
        result_df.where("status != 'ok'").select("request_id", "status"),
    )


def test_band_scoring(spark, small_data, band_model, replay, output):
    start_job = partial(start_band_scoring, model_dir=band_model, output=output)
    result_df = replay(small_data, "training_rows", schemas.TRAINING_ROWS, start_job)
    expected_df = Bundle.load(spark, band_model).forest.predict(
        read_table(spark, small_data, "training_rows"), "band"
    )
    assert_rows_equal(
        result_df, expected_df.select("example_id", "opening_band", "band")
    )


def test_band_scoring_supports_model_too_large_for_one_process(
    spark, small_data, output, tmp_path
):
    training_df = read_table(spark, small_data, "training_rows")
    model_dir = str(tmp_path / "model")
    with settings(spark, {MAX_TREE_GROUP_LEAVES_SETTING: 1}):
        forest = Examples.split(training_df, "example_id").fit(TINY_FOREST_SETTINGS)
        Bundle(forest).save(spark, model_dir)
        stream_df = read_stream(
            spark, table_path(small_data, "training_rows"), schemas.TRAINING_ROWS
        )
        result_df = start_band_scoring(stream_df, model_dir, output).wait().read()
    assert_rows_equal(
        result_df,
        forest.predict(training_df, "predicted_band").select(result_df.columns),
    )


def test_missing_model_features_raise_before_stream_starts(
    spark, odd_data, band_model, output
):
    requests_df = read_stream(
        spark, table_path(odd_data, "score_requests"), schemas.SCORE_REQUESTS
    )
    for start_job in (start_request_scoring, start_band_scoring):
        with pytest.raises(MissingColumnError, match="year_since_release"):
            start_job(requests_df, band_model, output)


def test_missing_checkpoint_fails_stream_instead_of_skipping_rows(
    spark, odd_data, output, tmp_path
):
    stream_df = read_stream(
        spark, table_path(odd_data, "store_days"), schemas.STORE_DAYS
    )
    start_store_features(stream_df, output).wait()
    (tmp_path / "output" / "checkpoints").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="stream_id"):
        start_store_features(stream_df, output).wait()
