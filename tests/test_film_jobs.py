"""Tests for validation, quarantine, options and idempotency in the film jobs."""

import gzip
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, col, count, isnull, lit, pmod, stddev_pop, when

from marquee.operators.columns import MissingColumnError, count_duplicates
from marquee.plans import releases, talent
from marquee.plans.deliveries import ingest_deliveries
from marquee.plans.features import FeatureSpace, export_training_matrix
from marquee.plans.incremental import FilmCatalog, ProfileStore, advance_profiles
from marquee.plans.settings import LABEL, MODEL_FEATURES
from marquee.queries.common import AS_OF, OUTPUT_SETTING, read_films
from marquee.queries.features import training_matrix_export
from marquee.sources.folders import stage
from marquee.sources.inputs import read_table
from marquee.sources.stored import Load
from tests.odd_tables import FILM_HEADER, LINES_SCHEMA
from tests.support import assert_rows_equal, make_dataframe, settings


@pytest.fixture(scope="module")
def sheet(spark, odd_data):
    return read_table(spark, odd_data, "releases")


@pytest.fixture(scope="module")
def films(spark, odd_data):
    return stage(read_films(spark, odd_data), "films")


@pytest.mark.parametrize("column", ["trailer_id_3", "director"])
def test_clean_releases_reports_missing_column(sheet, column):
    with pytest.raises(MissingColumnError, match=column):
        releases.clean_releases(sheet.drop(column))


def test_extra_columns_pass_through_and_rows_with_nulls_are_dropped(sheet):
    extended_df = releases.clean_releases(
        sheet.withColumn("run.time", when(col("row_id") > 0, 90))
    )
    adjusted_df = releases.adjust_for_inflation(
        extended_df, releases.built_in_price_index(sheet.sparkSession), "left"
    )
    assert "run.time" in talent.explode_role_credits(adjusted_df).columns
    assert_rows_equal(
        adjusted_df.select("row_id"),
        releases.clean_releases(sheet).where("row_id > 0").select("row_id"),
    )


@pytest.mark.parametrize(
    ("how", "unindexed"), [("inner", []), ("left", [(1979, None), (2025, None)])]
)
def test_built_in_price_index(spark, how, unindexed):
    rows = [(date(year, 6, 1), 100.0) for year in (1979, 1980, 2024, 2025)]
    openings_df = make_dataframe(
        spark, rows, "release_date date, box_office_opening_day double"
    )
    adjusted_df = releases.adjust_for_inflation(
        openings_df, releases.built_in_price_index(spark), how
    )
    assert_rows_equal(
        adjusted_df.select("release_year", "adjusted_opening"),
        [(1980, 1657.0), (2024, 100.0), *unindexed],
    )


def test_price_index_allows_duplicates_but_rejects_conflicting_multipliers(
    spark, sheet
):
    index_df = releases.built_in_price_index(spark)
    clean_df = releases.clean_releases(sheet)
    assert_rows_equal(
        releases.adjust_for_inflation(clean_df, index_df.union(index_df)),
        releases.adjust_for_inflation(clean_df, index_df),
    )
    with pytest.raises(PySparkException, match="different multipliers"):
        releases.adjust_for_inflation(
            clean_df, index_df.union(index_df.withColumn("multiplier", lit(2.0)))
        ).collect()


def test_duplicates_are_counted_not_removed(spark):
    assert_rows_equal(
        count_duplicates(make_dataframe(spark, zip("xxxy"), "text string")),
        [(4, 2, 2, 1)],
    )


def test_read_sheet_assigns_row_ids_in_file_order(spark, tmp_path):
    # Synthetic film records.
    records = [
        '1,a,1917,2020-1-5,War,Eli,"Ana, Bo",10,,,,,,',
        "2,b,Two,2020-01-05,War,NA,Ana,20,,,,,,",
        "3,c,3,2021-1-1,War,Eli,Bo,5,,,,,,",
    ]
    (tmp_path / "sheet.csv").write_text("\n".join([FILM_HEADER, *records]))
    clean_df = releases.clean_releases(
        releases.read_sheet(spark, str(tmp_path / "sheet.csv"))
    )
    assert clean_df.orderBy("row_id").select("title", "cast_list").collect() == [
        ("1917", "Ana, Bo"),
        ("3", "Bo"),
    ]


def test_reingestion_adds_only_new_lines(spark, odd_data, tmp_path):
    lines_df = read_table(spark, odd_data, "release_lines")
    full = ingest_deliveries(lines_df, str(tmp_path / "at-once"))
    ingest_deliveries(lines_df.where("file_name = 'a.csv'"), str(tmp_path / "twice"))
    incremental = ingest_deliveries(lines_df, str(tmp_path / "twice"))
    assert_rows_equal(incremental.records, full.records)
    assert_rows_equal(incremental.quarantine, full.quarantine)
    assert_rows_equal(incremental.quarantine.drop("status").exceptAll(lines_df), [])
    assert_rows_equal(
        incremental.headers.where("size(missing_columns) > 0").select("file_name"),
        [("blank-header.csv",)],
    )


def test_strict_ingest_reports_file_and_missing_header_column(spark, tmp_path):
    lines_df = make_dataframe(
        spark, [(1, "a.csv", FILM_HEADER.replace("director", "Director"))], LINES_SCHEMA
    )
    with pytest.raises(ValueError, match="a.csv lacks director"):
        ingest_deliveries(lines_df, str(tmp_path), strict_headers=True)
    assert not list(tmp_path.iterdir())


def test_keep_codirected_includes_codirected_films_in_scaling(films):
    features_df = FeatureSpace.fit(films, AS_OF, keep_codirected=True).feature_table(
        films
    )
    moments_df = features_df.agg(
        count("*"), avg("dir_last_3_mean"), stddev_pop("dir_last_3_mean")
    )
    assert_rows_equal(moments_df, [(films.count(), 0.0, 1.0)])


def test_exported_matrix_round_trips_exactly(films, tmp_path):
    features_df = stage(FeatureSpace.fit(films, AS_OF).feature_table(films), "features")
    matrix_df, unlabelled_count = export_training_matrix(
        features_df, str(tmp_path / "matrix.csv")
    )
    assert sorted(matrix_df.collect()) == sorted(
        features_df.select("row_id", *MODEL_FEATURES, LABEL).dropna().collect()
    )
    assert unlabelled_count == features_df.where(isnull(LABEL)).count() > 0
    with pytest.raises(MissingColumnError, match="dir_last_5_mean"):
        export_training_matrix(
            features_df.drop("dir_last_5_mean"), str(tmp_path / "other.csv")
        )


def test_matrix_export_writes_gzipped_files_with_headers(spark, odd_data, tmp_path):
    with settings(spark, {OUTPUT_SETTING: str(tmp_path)}):
        row_ids = [
            row.row_id for row in training_matrix_export(spark, odd_data).collect()
        ]
    files = [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in tmp_path.rglob("part-*.csv.gz")
    ]
    assert {lines[0] for lines in files} == {
        ",".join(["row_id", *MODEL_FEATURES, LABEL])
    }
    assert (
        sorted(int(line.split(",")[0]) for lines in files for line in lines[1:])
        == sorted(row_ids)
        != []
    )


def test_catalog_merge_is_order_independent_and_idempotent(spark, sheet, tmp_path):
    full = FilmCatalog(spark, str(tmp_path / "at-once"))
    incremental = FilmCatalog(spark, str(tmp_path / "in-loads"))
    full.merge(sheet, Load("all"))
    for bucket in (2, 0, 2, 1, 0):
        incremental.merge(
            sheet.where(pmod("row_id", lit(3)) == bucket), Load(f"part {bucket}")
        )
    assert_rows_equal(
        *(
            catalog.films.read().drop("first_load", "last_load")
            for catalog in (incremental, full)
        )
    )
    assert_rows_equal(
        incremental.quarantine.read().select("row_id"),
        sheet.where("film_id IS NULL").select("row_id"),
    )


def test_profile_store_ignores_duplicate_loads(spark, films, tmp_path):
    store = ProfileStore(spark, str(tmp_path), AS_OF)
    for bucket in (0, 1, 1, 0):
        store.merge(
            films.where(pmod("row_id", lit(2)) == bucket), Load(f"part {bucket}")
        )
    expected_df = talent.build_role_profiles(films, AS_OF)
    assert_rows_equal(store.read().select(expected_df.columns), expected_df)
    with pytest.raises(FileExistsError, match="as_of"):
        ProfileStore(spark, str(tmp_path), AS_OF.replace(year=2025)).merge(
            films, Load("later")
        )


def test_advance_profiles_is_idempotent_and_allows_further_loads(
    spark, films, tmp_path
):
    path = str(tmp_path)
    new_as_of = AS_OF.replace(year=2026)
    ProfileStore(spark, path, AS_OF).merge(films.where("row_id < 0"), Load("first"))
    versions = [
        advance_profiles(spark, path, new_as_of).table.version() for _ in range(2)
    ]
    assert (versions, ProfileStore.stored_as_of(spark, path)) == ([2, 2], new_as_of)
    advanced_store = ProfileStore(spark, path, new_as_of)
    for load_id in ("first", "second"):
        advanced_store.merge(films.where("row_id >= 0"), Load(load_id))
    expected_df = talent.build_role_profiles(films, new_as_of)
    assert_rows_equal(advanced_store.read().select(expected_df.columns), expected_df)
    with pytest.raises(ValueError, match="cannot move back"):
        advance_profiles(spark, path, AS_OF)
