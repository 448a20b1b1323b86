"""Tests for parsing and cleaning. The malformed values in this file are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from styledrift.functions.parsing import parse_date, parse_list, parse_number
from styledrift.operators import cleaning, summaries
from styledrift.schemas import RAW_COLUMNS, SCHEMAS, TRACK_TYPES
from tests.datasets import make_raw_track
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.fixture
def raw(frame):
    return lambda *rows: frame(
        [[row[name] for name in RAW_COLUMNS] for row in rows], SCHEMAS["raw_tracks"]
    )


def assert_parses(frame, parse, expected):
    df = frame([(text,) for text in expected], "text string")
    assert_rows_equal(df.select("text", parse("text")), expected.items())


def test_parse_number(frame):
    valid = {"7": 7.0, " -1.5 ": -1.5, "+.5": 0.5, "25E-2": 0.25}
    valid |= {"NaN": math.nan, "-Infinity": -math.inf, "1e50": math.inf}
    invalid = [None, "", " ", "1,5", "1 5", "2f", "3D", "0x1p3", "-", "e5", "infant"]
    assert_parses(frame, parse_number, valid | dict.fromkeys(invalid))


def test_parse_date(frame):
    valid = {
        "1922": date(1922, 1, 1),
        "1922-06": date(1922, 6, 1),
        " 1987-6-5 ": date(1987, 6, 5),
        "2000-02-29T23:59:59": date(2000, 2, 29),
        "1500-03-01 12:00": date(1500, 3, 1),
        "1987-06-05 7:05:01.250+02:00": date(1987, 6, 5),
        "1987-06-05T23:00:00Z ": date(1987, 6, 5),
    }
    invalid = [
        None,
        "",
        "bad",
        "2020-02-30",
        "1999-00-00",
        "0000",
        "87",
        "19870",
        "+1987",
        "5/6/1987",
        "1987-06 x",
    ]
    invalid += [
        "1987-06-05 junk",
        "1987-06-05Tuesday",
        "1987-06-05 - 1988-01-01",
        "1987-06-05T",
        "1987-06-05 7:61",
    ]
    assert_parses(frame, parse_date, valid | dict.fromkeys(invalid))


def test_parse_list(frame):
    valid = {
        "[]": [],
        """ [ 'a' ,"a", 'A ' ] """: ["a", "a", "A "],
        r"""["café", 'it\'s', "a, b]", '"']""": ["café", "it's", "a, b]", '"'],
        str(["x" * 50_000, *map(str, range(20_000))]): [
            "x" * 50_000,
            *map(str, range(20_000)),
        ],
    }
    invalid = [None, "", "a;b", "['a', 'b", "['a', None]", "[null]", "[1]", "[['a']]"]
    invalid += ["['a'] b", "['a',]", r"['\q']"]
    assert_parses(frame, parse_list, valid | dict.fromkeys(invalid))


def test_clean_tracks_casts_columns_to_schema_types(raw):
    cleaned_df = cleaning.clean_tracks(
        raw(make_raw_track(release_date="1922-06", name=" Song "))
    )
    assert cleaned_df.dtypes == list(TRACK_TYPES.items())
    assert_rows_equal(
        cleaned_df.select("name", "duration", "release_date", "year"),
        [(" Song ", 3.5, date(1922, 6, 1), 1922)],
    )


def test_outcome_uses_first_matching_rule(raw):
    cases = [
        ("kept", {"release_date": "1920-01-01"}),
        ("kept", {"release_date": "2020-12-31"}),
        ("kept", {"tempo": "Infinity"}),
        ("kept", {"instrumentalness": "0", "speechiness": "0.75"}),
        ("kept", {"instrumentalness": "0.001", "speechiness": "0.9"}),
        ("bad_date", {"release_date": "1919-12-31"}),
        ("bad_date", {"release_date": "2021-01-01"}),
        ("bad_date", {"release_date": None, "name": None}),
        ("incomplete", {"tempo": "x"}),
        ("incomplete", {"liveness": "NaN"}),
        ("incomplete", {"explicit": ""}),
        ("incomplete", {"name": None, "instrumentalness": "0", "speechiness": "0.9"}),
        ("spoken_word", {"instrumentalness": "0", "speechiness": "0.9"}),
    ]
    rows = [
        make_raw_track(id=f"{outcome}:{i}", **overrides)
        for i, (outcome, overrides) in enumerate(cases)
    ]
    assert_rows_equal(
        cleaning.with_outcome(raw(*rows)),
        [(*row.values(), row["id"].split(":")[0]) for row in rows],
    )
    assert_rows_equal(
        cleaning.clean_tracks(raw(*rows)).select("id"),
        [(f"kept:{i}",) for i in range(5)],
    )


def test_cleaning_rules_are_configurable(raw):
    rules = cleaning.CleaningRules(last_date=date(2030, 1, 1), spoken_speechiness=0.95)
    row = make_raw_track(release_date="2025", instrumentalness="0", speechiness="0.9")
    assert cleaning.clean_tracks(raw(row), rules).count() == 1


def test_filters_do_not_reparse_columns(raw):
    assert (
        get_physical_plan(
            cleaning.clean_tracks(raw(make_raw_track()).repartition(2))
        ).count("try_cast(tempo")
        == 1
    )


def test_row_filters_handle_missing_values_differently(frame):
    rows = [
        (1, 1.0, "a"),
        (2, math.nan, "a"),
        (3, None, "a"),
        (4, math.inf, "a"),
        (5, 1.0, ""),
        (6, 1.0, None),
    ]
    df = frame(rows, "id int, x double, s string")

    def collect_ids(filtered_df):
        return sorted(row.id for row in filtered_df.collect())

    assert collect_ids(cleaning.drop_incomplete(df)) == [1, 4]
    assert collect_ids(cleaning.drop_incomplete(df, ["x"])) == [1, 4, 5, 6]
    assert collect_ids(cleaning.filter_not_null(df, "x")) == [1, 2, 4, 5, 6]
    assert collect_ids(
        cleaning.exclude_matching(df, col("x") == 1, col("s") == "a")
    ) == [2, 4, 5]


def test_basic_summaries(frame):
    df = frame([(3,), (1,), (3,), (2,)], "x int")
    assert summaries.row_count(df).collect() == [(4,)]
    assert summaries.distinct_sorted(df, "x").collect() == [(1,), (2,), (3,)]
    assert summaries.value_range(df, "x").collect() == [(1, 3)]
    assert summaries.count_by_group(df, "x").collect() == [(1, 1), (2, 1), (3, 2)]
