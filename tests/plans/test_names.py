"""Test accent-insensitive name matching. All people and suppliers are fictional."""

import re
import unicodedata

from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators.lookups import Lookup
from tallyhouse.plans.catalogue.people import load_people_directory
from tallyhouse.plans.catalogue.reports import directors_in_own_cast
from tallyhouse.plans.catalogue.store import CatalogueStore
from tallyhouse.plans.finance.loads import enrich_transactions
from tests.awkward_tables import customer, title
from tests.support import assert_rows_equal, make_df, write_files


def test_name_key_strips_accents_and_preserves_other_characters(spark):
    def strip_accents(char):
        decomposed = unicodedata.normalize("NFD", char)
        return (
            re.sub("[\u0300-\u036f]", "", decomposed)
            if re.search("[\u0300-\u036f]", decomposed)
            else char
        )

    names = [*map(chr, range(0x3000)), "ALe\u0308N  Søren", "Ǿ ß æ ł 한 が"]
    lowercase_df = make_df(spark, zip(names), "name STRING").select(
        "name", F.lower("name").alias("lower")
    )
    expected = [
        (name, "".join(map(strip_accents, lower)).replace("ø", "o"))
        for name, lower in lowercase_df.collect()
    ]
    assert [key for _, key in expected[-2:]] == ["alen  soren", "o ß æ ł 한 が"]
    assert_rows_equal(
        lowercase_df.select("name", name_key("name", ignore_accents=True)), expected
    )


def test_people_keep_id_and_first_spelling_across_loads(spark, tmp_path):
    def load_batch(dir_name, *records):
        source_dir = write_files(
            tmp_path / dir_name, {"titles.csv": "\n".join(records)}, "latin-1"
        )
        return load_people_directory(spark, source_dir, str(tmp_path / "directory"))

    first_load_df = load_batch(
        "first",
        title("s1", director="Zoë", cast="Alën, Bjørn,,ZOE"),
        title("s2", cast="ALEN,Al  en"),
        title("s2", director="Alën"),
        title("bad", director="Nobody", year="soon"),
    )
    expected = [
        (1, "zoe", "Zoë", 2, 1, 1, 1),
        (2, "alen", "Alën", 2, 1, 2, 1),
        (3, "bjorn", "Bjørn", 1, 0, 1, 0),
        (4, "al  en", "Al  en", 1, 0, 1, 0),
    ]
    assert_rows_equal(first_load_df, expected)
    second_load_df = load_batch("later", title("s9", director="Cy", cast="BJORN"))
    absent_people = [(*row[:3], 0, 0, 0, 0) for row in expected if row[0] != 3]
    assert_rows_equal(
        second_load_df, [*absent_people, expected[2], (5, "cy", "Cy", 1, 1, 0, 0)]
    )


def test_catalogue_ignores_accents_only_when_enabled(spark, tmp_path):
    records_df = make_df(
        spark, [(1, title("s1", director="JOSÈ", cast="José,Jose"))], "title_records"
    )
    default_store, accent_insensitive_store = (
        CatalogueStore(spark, str(tmp_path / str(flag)), (), flag) for flag in (0, 1)
    )
    default_store.load(records_df)
    accent_insensitive_store.load(records_df)
    assert_rows_equal(
        default_store.read().names("cast_member"), [(1, "José"), (2, "Jose")]
    )
    assert_rows_equal(
        accent_insensitive_store.read().names("cast_member"), [(1, "José")]
    )
    assert_rows_equal(directors_in_own_cast(default_store.read()), [])
    assert_rows_equal(
        directors_in_own_cast(default_store.read(), ignore_accents=True),
        [("T", "JOSÈ")],
    )

    CatalogueStore(spark, default_store.folder, ignore_accents=True).load(records_df)
    assert_rows_equal(default_store.read().links("cast_member"), [("s1", 1)])


def test_supplier_lookup_ignores_accents_only_when_enabled(spark):
    transactions_df = make_df(
        spark, [(1, 101, "CAFE SØL", None, None, "USD")], "financial_transactions"
    )
    customers_df = make_df(spark, [customer(1, "A", "B", None)], "dim_customers")
    rate_lookup = Lookup(
        make_df(spark, [("USD", 1.0)], "currency STRING, exchange_rate DOUBLE"),
        ["currency"],
    )
    schema = "supplier_name STRING, contact_name STRING, phone STRING, file_path STRING, line_no INT"
    supplier_rows = [("Café Sol", "Ida", "1", "a", 2), ("Cafè Sol", "Jo", "2", "a", 3)]
    suppliers_df = make_df(spark, supplier_rows, schema)
    for ignore_accents, expected_contact in [(False, None), (True, "Ida")]:
        enriched_df = enrich_transactions(
            transactions_df, customers_df, rate_lookup, suppliers_df, ignore_accents
        )
        assert_rows_equal(
            enriched_df.select("supplier_contact_name"), [(expected_contact,)]
        )
