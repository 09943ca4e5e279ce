"""Explicit schemas for the streaming source tables."""

from __future__ import annotations

from marquee.plans import settings

RELEASES = """
    row_id bigint, film_id bigint, external_id string, title string, release_date string, genre string,
    director string, cast_list string, box_office_opening_day double, box_office_opening_weekend double,
    trailer_id_1 string, trailer_id_3 string, trailer_id_4 string, spare_column string, sheet_note string,
    loaded_at timestamp_ntz
"""

STORE_DAYS = """
    row_id bigint, store_id bigint, sale_date date, sales_amount double, day_of_week int, sale_month int,
    sale_year int, store_type string, assortment string, received_at timestamp_ntz
"""

SCORE_REQUESTS = "request_id bigint, sent_at timestamp_ntz, content_type string, accept_type string, body_text string"

SCORED_ROWS = """
    score_id bigint, run_id bigint, batch_id bigint, split_name string, true_band string, predicted_band string,
    baseline_band string, scored_at timestamp_ntz
"""

TRAINING_ROWS = ", ".join(
    f"{column} {data_type}"
    for columns, data_type in (
        (["example_id"], "bigint"),
        (settings.CALENDAR_FEATURES, "int"),
        (settings.COUNT_FEATURES, "bigint"),
        (settings.MONEY_FEATURES, "double"),
        (settings.GENRE_FEATURES, "int"),
        ([settings.LABEL], "string"),
    )
    for column in columns
)
