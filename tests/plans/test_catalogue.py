"""Test catalogue loads, crash recovery and the cast graph. All titles are synthetic."""

import pytest

from tallyhouse.plans.catalogue import duckdb_sql, queries, reports
from tallyhouse.plans.catalogue.store import (
    CatalogueStore,
    check_catalogue,
    delete_old_shows,
    load_catalogue,
)
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.tables import ParquetTable
from tests.awkward_tables import title
from tests.brute_force import components, shortest_distances
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    get_parquet_mtimes,
    stopping_at,
    write_files,
)


@pytest.fixture
def store(spark, tmp_path):
    return CatalogueStore(spark, str(tmp_path / "catalogue"))


def make_title_records(spark, *records, start=1):
    return make_df(spark, enumerate(records, start), "title_records")


def assert_no_key_violations(store):
    assert_rows_equal(check_catalogue(store.spark, store.folder), [])


def test_check_catalogue_reports_key_violations(spark, store):
    store.load(make_title_records(spark, title("s1", genre="Drama")))
    links = store.links("genre")
    links.append(make_df(spark, [("s1", 1), ("gone", 7)], links.schema))
    assert_rows_equal(
        check_catalogue(spark, store.folder),
        [
            ("genre link", "s1, 1", 2),
            ("genre link to show", "gone", 1),
            ("genre link to name", "7", 1),
        ],
    )


@pytest.mark.parametrize("header", [[], ["show_id,type"]], ids=["bare", "header"])
def test_latin_1_load_quarantines_only_malformed_records(
    spark, tmp_path, store, header
):
    records = [
        title("s1", name='Été\n"2"'),
        'a 24" screen,short',
        "",
        title("s2", name="Two"),
    ]
    source_dir = write_files(
        tmp_path / "in", {"titles.csv": "\r\n".join(header + records)}, "latin-1"
    )
    shows_df = load_catalogue(spark, source_dir, store.folder)
    assert_rows_equal(
        shows_df.select("show_id", "title"), [("s1", 'Été\n"2"'), ("s2", "Two")]
    )
    assert_rows_equal(
        store.quarantine.read(), [(3 + len(header), "too_few_fields", 2, records[1])]
    )


def test_names_keep_id_and_spelling_across_loads_and_crashes(spark, store):
    store.load(make_title_records(spark, title("s1", cast="Bo,Al")))
    second_batch_df = make_title_records(
        spark, title("s2", cast="Zed,AL,Cy", genre="Drama")
    )
    with stopping_at(Location, "move_to", 2), pytest.raises(SimulatedCrash):
        store.load(second_batch_df, load_no=2)
    for _ in range(2):
        store.load(second_batch_df, load_no=2)
    names_df = store.names("cast_member").read()
    assert_rows_equal(
        names_df, [(1, "Bo", 1), (2, "Al", 1), (3, "Zed", 2), (4, "Cy", 2)]
    )
    assert_rows_equal(
        store.links("cast_member").read(), [("s2", 2), ("s2", 3), ("s2", 4)]
    )
    assert_no_key_violations(store)


def test_add_upserts_shows_and_inserts_only_new_links(spark, store):
    store.add(
        make_title_records(
            spark, title("s1", name="Old", cast="Al"), title("s2", name="Kept")
        )
    )
    for _ in range(2):
        store.add(
            make_title_records(spark, title("s1", name="New", cast="al,Bo"), start=3)
        )
    assert_rows_equal(
        store.shows.read().select("show_id", "title"), [("s1", "New"), ("s2", "Kept")]
    )
    assert_rows_equal(store.links("cast_member").read(), [("s1", 1), ("s1", 2)])


def test_add_is_append_only_and_superseded_by_deletes_and_full_loads(spark, store):
    store.load(
        make_title_records(
            spark, title("s1", added="2023-01-01"), title("s2", cast="Al")
        )
    )
    mtimes_before = get_parquet_mtimes(store.folder).items()
    store.add(
        make_title_records(spark, title("s1", added="2020-01-01", cast="Bo"), start=3)
    )
    assert mtimes_before < get_parquet_mtimes(store.folder).items()
    assert_rows_equal(
        delete_old_shows(spark, store.folder, 2022).select("show_id"), [("s2",)]
    )
    assert_rows_equal(store.links("cast_member").read(), [("s2", 1)])
    store.add(make_title_records(spark, title("s3"), start=4))
    store.load(make_title_records(spark, title("s4")))
    assert_rows_equal(store.shows.read().select("show_id"), [("s4",)])


def test_parses_additional_date_formats(spark, tmp_path):
    store = CatalogueStore(spark, str(tmp_path), date_formats=["MMMM d, yyyy"])
    store.load(make_title_records(spark, title("s1", added="May 5, 2020")))
    assert_rows_equal(
        store.shows.read().select("date_added_day", "date_added_year"), [("05", 2020)]
    )


@pytest.mark.parametrize("finished_tables", [2, 4])
def test_interrupted_delete_preserves_referential_integrity(
    spark, store, finished_tables
):
    dimensions = {"director": "Di", "cast": "Al", "country": "Avaria", "genre": "Drama"}
    old_title = title("old", added="2021-12-31", **dimensions)
    undated_title = title("undated", cast="Bo")
    store.load(make_title_records(spark, old_title, undated_title))
    with stopping_at(ParquetTable, "_publish", finished_tables + 1), pytest.raises(
        SimulatedCrash
    ):
        delete_old_shows(spark, store.folder, 2022)
    assert_no_key_violations(store)
    assert_rows_equal(
        delete_old_shows(spark, store.folder, 2022).select("show_id"), [("undated",)]
    )
    assert_no_key_violations(store)
    assert_rows_equal(store.read().names("cast_member"), [(1, "Al"), (2, "Bo")])
    assert_rows_equal(store.read().links("cast_member"), [("undated", 2)])


def test_reports_on_stored_model_match_reference_sql(spark, awkward_dir, store):
    store.load(read_table(spark, awkward_dir, "title_records"))
    sql_by_report = {
        reports.longest_running_shows: duckdb_sql.LONGEST_RUNNING_SHOWS,
        reports.directors_in_own_cast: duckdb_sql.DIRECTORS_IN_OWN_CAST,
        reports.titles_by_country_and_genre: duckdb_sql.TITLES_BY_COUNTRY_AND_GENRE,
    }
    for report, sql in sql_by_report.items():
        assert_matches_sql(report(store.read()), awkward_dir, sql)


def read_cast_members(data_dir):
    _, links = run_duckdb_query(data_dir, duckdb_sql.CATALOGUE_LINKS)
    return [
        (show, name) for dimension, show, _, name in links if dimension == "cast_member"
    ]


def test_collaboration_groups(spark, data_dir):
    groups = {min(group): group for group in components(read_cast_members(data_dir))}
    expected = [
        (name, label, len(group)) for label, group in groups.items() for name in group
    ]
    assert_rows_equal(queries.cast_collaboration_groups(spark, data_dir), expected)


def test_degrees_of_separation(spark, data_dir):
    cast = read_cast_members(data_dir)
    _, top_cast_members = run_duckdb_query(data_dir, duckdb_sql.TOP_CAST_MEMBERS)
    degrees = (
        shortest_distances(cast, min(top_cast_members)[1]) if top_cast_members else {}
    )
    expected = {(name, degrees.get(name)) for _, name in cast}
    assert_rows_equal(queries.cast_degrees_of_separation(spark, data_dir), expected)
