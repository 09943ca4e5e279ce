"""Small test tables with edge cases, missing values, duplicates and skewed keys.

All names, titles and documents are synthetic, and much of the text is intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from itertools import product
from math import inf, nan

import pyarrow as pa

from marquee.plans.registry import REPORT_SCHEMA
from marquee.plans.settings import OPENING_BANDS
from marquee.streaming import schemas
from tests.support import make_arrow_table

FILM_HEADER = (
    "film_id,external_id,title,release_date,genre,director,cast,box_office_opening_day,box_office_opening_weekend,"
    "trailer_id_1,trailer_id_3,trailer_id_4,,sheet_note"
)
REQUEST_HEADER = "Store,Date,Sales,DayOfWeek,Month,Year,StoreType,Assortment"
LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
PLANS_SCHEMA = "plan_id bigint, title string, release_date string, genre string, director string, cast_list string"
INDEX_SCHEMA = "index_year bigint, multiplier double"

_VALID_DATES = (
    "2024-06-30",
    "2024-7-1",
    "2023-07-01",
    "2023-07-02",
    "2023-6-30",
    "2020-02-29",
    "2020-1-5",
    "2020-01-05",
    "2004-07-05",
    "2004-07-06",
    "1980-01-01",
    "2022-12-31",
    "2022-07-01",
)
_EDGE_CASE_DATES = (
    None,
    "",
    "TBA",
    "2023-02-29",
    "2023-13-01",
    "0000-01-01",
    " 2023-01-01",
    "2023-01-01\n",
    "2023-01-01 00:00:00",
    "23-1-1",
    "2023",
    "٢٠٢٣-1-1",
    "1979-12-31",
    "2025-01-01",
    "1500-03-01",
)
_CASTS = (
    "Ana, Bo, Cy, Di",
    "Ana,Bo",
    "Ana",
    " Ana , , Cy",
    "Bo, Bo, Ana",
    "Cy, Ana, Bo",
    "",
    ",",
    "ana, Bo\t, Cy",
    "Zoé, Zoé",
    ", ".join(f"Extra {n}" for n in range(300)),
    None,
)
_DIRECTORS = ("Studio",) * 5 + (
    " Studio ",
    "Eli",
    "Fay",
    "Eli, Fay",
    ",Eli",
    "Gus,",
    "",
    None,
)
_GENRES = (
    "War, War",
    "Drama",
    "action, Crime",
    "Comedy ,Action",
    ", Drama",
    "Crime, Comedy, War",
    "\U0001f3ac",
    "Ａ",
    "",
    None,
)
_MULTIPLIERS = {
    1980: 10.25,
    1990: 5.0,
    2004: 2.5,
    2020: 1.12,
    2022: 1.07,
    2023: 1.0,
    2024: 1.0,
}
_EDGE_CASE_OPENINGS = (
    0.0,
    -0.0,
    -1.0,
    5e6,
    5e6 + 1,
    100e6,
    700e6,
    700e6 + 1,
    nan,
    inf,
    -inf,
    None,
)


def _make_film(rng: random.Random) -> dict[str, object]:
    return {
        "title": rng.choice(["One", "One", "Two", 'A "Third", \\', "", None]),
        "release_date": rng.choice(
            _VALID_DATES * 6 + ("2023-07-01",) * 30 + _EDGE_CASE_DATES
        ),
        "genre": rng.choice(_GENRES),
        "director": rng.choice(_DIRECTORS),
        "cast_list": rng.choice(_CASTS),
    }


def make_releases(rng: random.Random) -> pa.Table:
    films = [
        _make_film(rng)
        | {
            "box_office_opening_day": rng.choice(
                [*_EDGE_CASE_OPENINGS, *(rng.uniform(0, 2e8) for _ in range(25))]
            )
        }
        for _ in range(500)
    ]
    films += films[:60] + films[:20]
    row_ids = rng.sample(range(-(10**15), 10**15), len(films))
    load_times = [
        datetime(2024, 1, 1),
        datetime(2024, 12, 31, 23, 59, 59),
        datetime(2025, 1, 1),
        datetime(2025, 2, 1),
    ]
    row_metadata = (
        {
            "row_id": row_id,
            "film_id": rng.choice([None, 1, 1, *rng.sample(range(200), 3)]),
            "loaded_at": rng.choice(load_times),
        }
        for row_id in row_ids
    )
    return make_arrow_table(
        [film | metadata for film, metadata in zip(films, row_metadata)],
        schemas.RELEASES,
    )


def planned_releases(rng: random.Random) -> pa.Table:
    plans = [_make_film(rng) | {"plan_id": plan_id} for plan_id in range(60)]
    unseen_talent = {"cast_list": "New, Ana", "director": "New"}
    plans += [
        plan | unseen_talent | {"plan_id": 100 + plan["plan_id"]} for plan in plans[:30]
    ]
    return make_arrow_table(plans + plans[:10], PLANS_SCHEMA)


def release_lines() -> pa.Table:
    titles = (
        "Plain",
        '"a, b"',
        '"say ""hi"""',
        '""""',
        '"two\nlines"',
        "two\nlines",
        "cr\rhere",
        'half"way',
        '"open',
        '"a"b',
        ' "a"',
        " padded ",
        "back\\slash\\",
        '"back\\"',
        "NA",
        '"NA"',
        '""',
        "na",
        '"' + 'x,""' * 20_000 + '"',
    )
    openings = (
        "1",
        "+1.",
        "-.5",
        "1e3",
        "1E-3",
        "",
        "n/a",
        '"12"',
        " 1",
        "1d",
        "1e999",
        "inf",
        "0x10",
        ".",
        "1e",
        "lots",
    )
    records = [f"7,x,{title},2020-1-5,Drama,Eli,Ana,10,,,,,," for title in titles]
    records += [
        f"{'9' * 19},x,T,TBA,Drama,Eli,Ana,{opening},word,,,,," for opening in openings
    ]
    files = {
        "a.csv": [
            FILM_HEADER,
            *records,
            "",
            " ",
            FILM_HEADER,
            "," * 12,
            "," * 13,
            "," * 14,
            records[0],
        ],
        "b.csv": [FILM_HEADER, *records[:3]],
        "header-only.csv": [FILM_HEADER],
        "blank-header.csv": ["", *records[len(titles) : len(titles) + 7]],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    return make_arrow_table(
        [(3 * index, *line) for index, line in enumerate(lines)], LINES_SCHEMA
    )


def store_days(rng: random.Random) -> pa.Table:
    def make_report(row_id: int) -> dict[str, object]:
        sale_date = rng.choice(
            [None]
            + [date(2024, 1, 1)] * 2
            + [date(2024, 3, 1) + timedelta(rng.randrange(90))] * 4
        )
        sales = (
            rng.choice([None, nan, inf, 0.0, -5.0])
            if rng.random() < 0.03
            else round(rng.uniform(1, 900), 2)
        )
        return {
            "row_id": row_id,
            "store_id": rng.choice([1] * 8 + [None, 2, 2, -3, rng.randrange(10, 40)]),
            "sale_date": sale_date,
            "sales_amount": sales,
            "day_of_week": rng.choice([None, 1, 2, 7]),
            "sale_month": rng.choice([None, row_id % 12]),
            "store_type": rng.choice([None, None, "a", "A", " a", ""]),
        }

    return make_arrow_table(
        map(make_report, rng.sample(range(10**12), 700)), schemas.STORE_DAYS
    )


def score_requests(rng: random.Random) -> pa.Table:
    record = "1,2024-01-01,5,1,1,2024,a,b"
    history = "\n".join(
        f"{rng.choice(['1'] * 8 + ['1.0', '2', 'NA'])},{rng.choice(['', '2024-1-9', f'2024-01-{day % 28 + 1:02}'])},"
        f"{'null' if day == 3 else day * 1.5},{rng.choice(['', 1, 2])},,2024,{rng.choice(['', 'a', 'b', 'B'])},"
        for day in range(90)
    )
    bodies = [
        None,
        "",
        "\n\r\n",
        '{"Store": 1}',
        REQUEST_HEADER,
        f"\n{REQUEST_HEADER}\r\n\r\n",
        f"{REQUEST_HEADER}\n{history}",
        f"{REQUEST_HEADER}\n{record}",
        f"\r\n{REQUEST_HEADER}\r\n\r\n{record}\r\n{record}\r\n",
        f"{REQUEST_HEADER.lower()}\n{record}",
        f"{REQUEST_HEADER},Store\n{record},1",
        f'{REQUEST_HEADER},"x\n{record},1',
        f'"Store",Note,{REQUEST_HEADER[6:]},Note\n"1","x, ""y""",{record[2:]},',
        f"{','.join(reversed(REQUEST_HEADER.split(',')))}\n{','.join(reversed(record.split(',')))}",
        *(
            f"{REQUEST_HEADER}\n{record}\n{last_line}"
            for last_line in (
                "1,2",
                f"{record},9",
                " ",
                f"x{record}",
                f" {record}",
                f'{record}"',
                ",,,,,,,",
                REQUEST_HEADER,
                "1,d,1e999,1,1,1,a,b",
                '-0,d,-.5e1,1,1,1,"b,", b',
            )
        ),
    ]
    media_types = [
        ("text/csv", "application/json"),
        (None, None),
        ("TEXT/CSV", None),
        ("text/csv", "*/*"),
    ]
    requests = [
        {
            "request_id": len(media_types) * index + variant,
            "content_type": content_type,
            "accept_type": accept_type,
            "body_text": body,
        }
        for index, body in enumerate(bodies)
        for variant, (content_type, accept_type) in enumerate(media_types)
    ]
    return make_arrow_table(
        requests + requests[::5] + [requests[24]] * 40, schemas.SCORE_REQUESTS
    )


def scored_rows(rng: random.Random) -> pa.Table:
    bands = OPENING_BANDS.labels

    def make_row(score_id: int) -> tuple[object, ...]:
        run_id = rng.choice([1, 1, 2, rng.randrange(3, 60)])
        true_band = rng.choice([None, *bands[:4]])
        tuned_band, baseline_band = (
            rng.choice([true_band] * 7 + [None, bands[1], bands[5]]) for _ in range(2)
        )
        scored_at = datetime(2024, 1, 1) + timedelta(
            days=rng.randrange(6), microseconds=rng.choice([0, -1])
        )
        return (
            score_id,
            run_id,
            run_id // 2,
            rng.choice(["train", "test"]),
            true_band,
            tuned_band,
            baseline_band,
            scored_at,
        )

    rows = list(map(make_row, rng.sample(range(-(10**6), 10**6), 500)))
    return make_arrow_table(rows + rows[::7] + rows[:2] * 100, schemas.SCORED_ROWS)


def fold_predictions(rng: random.Random) -> pa.Table:
    rows = [
        (
            search_id,
            candidate_no,
            row_no % 3,
            row_no,
            "a",
            None if search_id == 3 or rng.random() < 0.02 else rng.choice("aab"),
        )
        for search_id in (1, 2, 3)
        for candidate_no in range(1, 31)
        for row_no in range(7)
        if (candidate_no, row_no % 3) != (5, 2)
    ]
    schema = "search_id bigint, candidate_no int, fold_no int, row_no int, true_band string, predicted_band string"
    return make_arrow_table(rows + rows[::4], schema)


def metrics_json(value: object, before: str = "") -> str:
    return f'{{{before}"classification_metrics": {{"accuracy": {{"value": {value}, "standard_deviation": "NaN"}}}}}}'


def eval_reports(rng: random.Random) -> pa.Table:
    valid = metrics_json(0.8)
    documents = [
        *map(
            metrics_json,
            (
                0.7,
                0.6999,
                1,
                0,
                "7e-1",
                "NaN",
                "null",
                '"0.9"',
                "true",
                "[0.9]",
                "1e999",
                ".9",
            ),
        ),
        None,
        "",
        valid[:-1],
        f"{valid} x",
        f"{valid}}}",
        f"{valid},{valid}",
        f"[{valid}]",
        f"\n {valid} \n",
        valid.upper(),
        valid.replace('"', "'"),
        valid.replace('"NaN"', "NaN"),
        metrics_json(0.9, '"a": {"value": 0}, "a": 1, '),
        *[valid] * 20,
    ]
    reports = [
        (
            index,
            rng.choice(["main", "main", "Main", ""]),
            datetime(2024, 1, rng.randint(1, 4)),
            threshold,
            rng.choice([None, "Approved", ""]),
            f"models/{index}",
            document,
        )
        for index, (document, threshold) in enumerate(
            product(documents, (None, 0.8, 0.95))
        )
    ]
    return make_arrow_table(reports + reports[::3], REPORT_SCHEMA)


def build_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build all edge-case tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "releases": make_releases(rng),
        "price_index": make_arrow_table(_MULTIPLIERS.items(), INDEX_SCHEMA),
        "planned_releases": planned_releases(rng),
        "release_lines": release_lines(),
        "store_days": store_days(rng),
        "score_requests": score_requests(rng),
        "scored_rows": scored_rows(rng),
        "fold_predictions": fold_predictions(rng),
        "eval_reports": eval_reports(rng),
    }
