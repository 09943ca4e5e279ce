"""Query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime

import pytest

from marquee.operators.drift import measure_drift
from marquee.queries.catalog import QUERIES
from marquee.streaming import schemas
from tests.odd_tables import INDEX_SCHEMA, REQUEST_HEADER
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_dataframe,
    write_parquet,
)

DEFAULT_FILM = {
    "title": "One",
    "release_date": "2024-01-05",
    "genre": "Drama",
    "director": "Eli",
    "cast_list": "Ana",
    "box_office_opening_day": 1e6,
    "loaded_at": datetime(2024, 2, 1),
}
# Ana and Eli reach the top tier with 13 hits. Bo and Fay stay in the low tier, and the middle tier is empty.
HIT_AND_FLOP_OVERRIDES = [{"box_office_opening_day": 2e8}] * 13 + [
    {"cast_list": "Bo", "director": "Fay"}
]


@pytest.fixture
def query(spark, tmp_path):
    def run(query_name, table_name, rows, schema):
        write_parquet(
            tmp_path / f"{table_name}.parquet", make_arrow_table(rows, schema)
        )
        write_parquet(
            tmp_path / "price_index.parquet",
            make_arrow_table([(2023, 2.0), (2024, 1.0)], INDEX_SCHEMA),
        )
        return QUERIES[query_name](spark, str(tmp_path))

    return run


@pytest.fixture
def on_films(query):
    def run(query_name, overrides):
        rows = [
            DEFAULT_FILM | override | {"row_id": row_id}
            for row_id, override in enumerate(overrides)
        ]
        return query(query_name, "releases", rows, schemas.RELEASES)

    return run


def test_war_maps_to_action_only_as_second_genre(on_films):
    expected_by_genre = {
        "War, War": ("others", "action"),
        " Crime ,Comedy, War": ("crime", "comedy"),
        "action": ("others", "others"),
        ", Drama": ("others", "drama"),
        None: ("others", "others"),
    }
    rows = sorted(
        on_films(
            "genre_indicators", [{"genre": genre} for genre in expected_by_genre]
        ).collect()
    )
    active_indicators = [
        [name for name in row.__fields__[1:] if row[name]] for row in rows
    ]
    assert active_indicators == [
        [f"genre_1_{first}", f"genre_2_{second}"]
        for first, second in expected_by_genre.values()
    ]


def test_tier_codes_are_contiguous_when_a_tier_is_missing(on_films):
    codes_df = on_films("tier_codes", HIT_AND_FLOP_OVERRIDES).where("row_id >= 12")
    assert_rows_equal(
        codes_df.select(
            "cast_1_tier",
            "cast_1_tier_code",
            "cast_2_tier",
            "cast_2_tier_code",
            "dir_tier_code",
        ),
        [("Top-Tier", 1, "Top-Tier", 0, 1), ("Low-Tier", 0, "Top-Tier", 0, 0)],
    )


def test_attrition_counts_row_under_first_failed_check(on_films):
    overrides_by_outcome = {
        "trainable": {"release_date": "2023-1-5", "box_office_opening_day": 3.5e8},
        "no_band": {"box_office_opening_day": 3.5e8 + 1},
        "co_directed": {"director": "Eli, Fay"},
        "year_not_indexed": {"release_date": "2022-1-5"},
        "other_missing": {"title": None},
        "no_revenue_or_cast": {"cast_list": None},
        "bad_date": {"release_date": "2023-02-29"},
    }
    films, film, expected = [], {}, []
    for count, (outcome, override) in enumerate(overrides_by_outcome.items(), 1):
        film = film | override
        films += [film] * count
        expected.append((outcome, 8 - count, count))
    assert_rows_equal(on_films("release_attrition", films), expected)


def test_request_validation_reports_first_failed_check(query):
    valid_body = f"{REQUEST_HEADER}\r\n\r\n1,2024-01-01,NA,1,1,2024,a,b"
    cases = [
        ("text/plain", "*/*", "Store", "bad_content_type", None),
        ("text/csv", "*/*", "Store", "bad_header", None),
        ("text/csv", "*/*", REQUEST_HEADER, "no_records", None),
        (
            "text/csv",
            "*/*",
            f"{valid_body}\n1,2024-01-02,lots,1,1,2024,a,b",
            "bad_record",
            None,
        ),
        ("text/csv", "*/*", valid_body, "bad_accept", None),
        (None, None, valid_body, "ok", 1),
    ]
    schema = (
        "request_id bigint, content_type string, accept_type string, body_text string"
    )
    status_df = query(
        "request_validation",
        "score_requests",
        [(i, *case[:3]) for i, case in enumerate(cases)],
        schema,
    )
    assert_rows_equal(status_df, [(i, *case[3:]) for i, case in enumerate(cases)])


def test_tied_candidates_share_rank_and_first_is_selected(query):
    folds_by_candidate = {
        1: ("a", "b", "b"),
        2: ("ab", "ab", "aaaa"),
        3: ("a", "a", "b"),
        4: ("a", "a", [None]),
        5: ("a", "a"),
    }
    rows = [
        (7, candidate, fold, 10 * fold + row_index, "a", prediction)
        for candidate, folds in folds_by_candidate.items()
        for fold, predictions in enumerate(folds)
        for row_index, prediction in enumerate(predictions)
    ]
    schema = "search_id bigint, candidate_no int, fold_no int, row_no int, true_band string, predicted_band string"
    assert_rows_equal(
        query("search_leaderboard", "fold_predictions", rows + rows[3:4], schema).drop(
            "search_id"
        ),
        [
            (1, 3, 1 / 3, 3, False),
            (2, 3, 2 / 3, 1, True),
            (3, 3, 2 / 3, 1, False),
            (4, 2, None, None, False),
            (5, 2, None, None, False),
        ],
    )


def test_drift_is_max_distance_between_empirical_cdfs(spark):
    training_df = make_dataframe(
        spark,
        [(value, 0.0) for value in (1.0, 2.0, 2.0, 4.0)],
        "moved double, still double",
    )
    new_df = make_dataframe(
        spark,
        [(value, -1e-9) for value in (0.0, 4.0000001, 5.0, 6.0, 7.0)],
        "moved double, still double",
    )
    assert_rows_equal(
        measure_drift(training_df, new_df, training_df.columns),
        [("moved", 4, 5, 1.0, 4.0, 1, 3, 0.6), ("still", 4, 5, 0.0, 0.0, 0, 0, 0.0)],
    )
    assert_rows_equal(
        measure_drift(training_df, new_df.limit(0), ["moved"]),
        [("moved", 4, 0, *[None] * 5)],
    )
