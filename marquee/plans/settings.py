"""Business rules for the opening-day revenue model."""

from __future__ import annotations

from marquee.functions.categories import Bands, TierRule

MILLION = 1_000_000

# Required film sheet columns, and unused columns that are dropped before checking for missing values.
SHEET_COLUMNS = (
    "row_id",
    "title",
    "release_date",
    "genre",
    "director",
    "cast_list",
    "box_office_opening_day",
)
UNUSED_SHEET_COLUMNS = (
    "film_id",
    "external_id",
    "box_office_opening_weekend",
    "trailer_id_1",
    "trailer_id_3",
    "trailer_id_4",
    "spare_column",
    "sheet_note",
)

# Built-in price index: inflation multipliers from each year (1980-2024) to 2024 prices, one decade per line.
FIRST_INDEX_YEAR = 1980
PRICE_MULTIPLIERS = (
    16.57,
    14.96,
    13.83,
    12.74,
    11.81,
    11.02,
    10.32,
    9.44,
    8.72,
    8.04,
    7.26,
    6.39,
    5.86,
    5.33,
    4.85,
    4.45,
    4.13,
    3.88,
    3.59,
    3.49,
    3.37,
    3.26,
    3.14,
    3.03,
    2.86,
    2.71,
    2.50,
    2.34,
    2.14,
    2.00,
    1.81,
    1.66,
    1.54,
    1.45,
    1.41,
    1.37,
    1.33,
    1.28,
    1.23,
    1.20,
    1.12,
    1.12,
    1.07,
    1.03,
    1.00,
)

# Model target: bands of inflation-adjusted opening revenue, with bin edges in millions.
LABEL = "opening_band"
OPENING_BANDS = Bands(
    tuple(
        edge * MILLION
        for edge in (0, 5, 10, 25, 50, 75, 100, 150, 200, 250, 300, 350, 400, 500, 700)
    )
)

# The four roles profiled for each film, and the column holding the person's name for each role.
CAST_ROLES = ("cast_1", "cast_2", "cast_3")
DIRECTOR_ROLE = "dir"
ROLES = (*CAST_ROLES, DIRECTOR_ROLE)
PERSON_COLUMNS = {
    **{role: role for role in CAST_ROLES},
    DIRECTOR_ROLE: "first_director",
}

# Tier thresholds: mean opening revenue of the three latest releases, and lifetime release count.
CAST_TIERS = (
    TierRule("Top-Tier", 100 * MILLION, 13),
    TierRule("Mid-Tier", 60 * MILLION, 8),
)
DIRECTOR_TIERS = (
    TierRule("Top-Tier", 120 * MILLION, 9),
    TierRule("Mid-Tier", 75 * MILLION, 5),
)
LOWEST_TIER = "Low-Tier"

# Genres with their own one-hot column. "War" maps to "Action" only when it is the second genre.
MAIN_GENRES = ("Action", "Crime", "Comedy", "Drama")
OTHER_GENRES = "Others"
SECOND_GENRE_ALIASES = {"War": "Action"}

# The 51 model features, in order.
CALENDAR_FEATURES = ("year_since_release", "month_of_year", "day_of_month")
COUNT_FEATURES = tuple(
    name
    for role, windows in {
        **dict.fromkeys(CAST_ROLES, (2, 3, 5)),
        DIRECTOR_ROLE: (2, 3, 5, 10, 20),
    }.items()
    for name in (
        *(f"{role}_last_{years}year_count" for years in windows),
        f"{role}_lifetime_count",
    )
)
MONEY_MEASURES = (
    "last_collection",
    "last_2_mean",
    "last_3_mean",
    "last_5_mean",
    "last_10_mean",
)
MONEY_FEATURES = tuple(
    f"{role}_{measure}" for role in ROLES for measure in MONEY_MEASURES
)
GENRE_FEATURES = tuple(
    f"genre_{slot}_{genre.lower()}"
    for slot in (1, 2)
    for genre in (*MAIN_GENRES, OTHER_GENRES)
)
MODEL_FEATURES = (*CALENDAR_FEATURES, *COUNT_FEATURES, *MONEY_FEATURES, *GENRE_FEATURES)

# Model publishing.
ACCURACY_THRESHOLD = 0.70
APPROVAL_STATUS = "PendingManualApproval"
