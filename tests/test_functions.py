"""Unit tests for the cell parsing, episode estimation and name matching column functions."""

from datetime import date, timedelta
from fractions import Fraction
from math import gcd

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelbook.functions import cells, estimates, text
from tests.tables import frame

CELL_CASES = {
    cells.sheet_text: {" a b ": "a b", "  ": None, "NA": "NA", "\ta\n": "\ta\n"},
    cells.verbatim_text: {
        " a ": " a ",
        "\\N": None,
        "NA": None,
        " ": None,
        "": None,
        "  ": "  ",
    },
    cells.dump_text: {" a ": "a", " \\N ": None, "  ": None, "na": "na"},
    cells.whole_number: {
        " +12 ": 12,
        "-007": -7,
        "2147483647": 2147483647,
        "2147483648": None,
        "22.5": None,
        "90 min": None,
        "12\n": None,
        "١٢": None,
    },
    cells.decimal_number: {
        " 7.5": 7.5,
        "7.": 7.0,
        "-.5E1": -5.0,
        "7,5": None,
        "7d": None,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "0x10": None,
    },
    cells.truncated_number: {
        "2.7": 2,
        "-2.7": -2,
        "02": 2,
        "1e2": 100,
        "3e9": None,
        "x": None,
    },
    cells.yes_flag: {
        " Yes": True,
        "": False,
        " ": False,
        None: False,
        "No": None,
        "yes": None,
    },
    cells.list_pieces: {
        "a,b,": ["a", "b"],
        ",a,,": ["", "a", ""],
        ",": [""],
        "a, a": ["a", " a"],
    },
    cells.filled_pieces: {",a,,b,a": ["a", "b"], ",": [], None: []},
}


def evaluate(spark, ddl, rows, expression) -> list:
    return [row[0] for row in frame(spark, ddl, rows).select(expression).collect()]


@pytest.mark.parametrize("parse", CELL_CASES, ids=lambda parser: parser.__name__)
def test_cell_parsers(spark, parse):
    cases = {None: None} | CELL_CASES[parse]
    assert evaluate(spark, "cell string", zip(cases), parse("cell")) == list(
        cases.values()
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**62), 2**62), st.integers(-(2**31), 2**31)),
        min_size=30,
    )
)
def test_division_rounds_half_to_even(spark, pairs):
    pairs = pairs + [(n, d) for n in range(-7, 8) for d in range(-4, 5)]
    quotient = estimates.divide_half_even(F.col("n"), F.col("d"))
    expected = [round(Fraction(n, d)) if d else None for n, d in pairs]
    assert evaluate(spark, "n bigint, d bigint", pairs, quotient) == expected


def estimate_watch_dates(spark, rows):
    ddl = "start date, days int, episode int, length int"
    columns = map(F.col, ("start", "days", "episode", "length"))
    return evaluate(spark, ddl, rows, estimates.estimate_watch_date(*columns))


@settings(max_examples=10, deadline=None)
@given(st.dates(max_value=date(9000, 1, 1)), st.integers(0, 5000), st.integers(2, 60))
def test_watch_dates_are_monotonic_from_start_to_end_date(
    spark, start, days, episode_count
):
    dates = estimate_watch_dates(
        spark, [(start, days, n, episode_count) for n in range(1, episode_count + 1)]
    )
    assert dates == sorted(dates)
    assert (dates[0], dates[-1]) == (start, start + timedelta(days))


def test_watch_date_rounding_distinguishes_ties_from_near_ties(spark):
    start, max_int = date(1, 1, 1), 2**31 - 1
    cases = [(days, n, 5) for days in (1, 2, 6) for n in range(1, 6)]
    for days in range(3_600_001, 3_600_400, 2):
        if gcd(days, max_int - 2) == 1:
            near_tie_index = pow(days, -1, max_int - 2) * (max_int // 2) % (max_int - 2)
            cases += [(days, near_tie_index + 1, max_int - 1), (days, 2**30, max_int)]
    expected = [
        start + timedelta(round(Fraction((n - 1) * d, length - 1)))
        for d, n, length in cases
    ]
    assert estimate_watch_dates(spark, [(start, *case) for case in cases]) == expected


def test_invalid_watch_dates_are_null(spark):
    start = date(2021, 1, 20)
    rows = [
        (start, 4, 1, 1),
        (start, 4, None, 3),
        (start, 4, -(2**31), 2),
        (date.min, 4, 0, 2),
    ]
    assert estimate_watch_dates(spark, rows) == [None] * 4


def test_estimate_release_year(spark):
    cases = {
        (2010, 2015, 2, 3): 2012,
        (2010, 2017, 2, 3): 2014,
        (2010, 2015, 9, 3): 2030,
        (2016, None, 2, 2): 2021,
        (2019, 2019, None, None): 2019,
        (2018, None, 5, 1): 2018,
        (2021, None, 1, None): None,
        (2000, 2010, 2**31 - 1, 2): None,
        (2**31 - 1, -(2**31), -(2**31), 2): None,
    }
    year = estimates.estimate_release_year(*map(F.col, "abcd"), as_of=date(2021, 3, 1))
    assert evaluate(spark, "a int, b int, c int, d int", cases, year) == list(
        cases.values()
    )


@pytest.mark.parametrize(("exempt_ids", "second"), [(["tt2"], 125), ([], 62)])
def test_runtime_is_divided_by_episode_count_only_for_miniseries(
    spark, exempt_ids, second
):
    rows = [
        ("tt1", "tvMiniSeries", 127, 2),
        ("tt2", "tvMiniSeries", 125, 2),
        ("tt3", "tvMiniSeries", 125, 0),
        ("tt4", "tvSeries", 45, 2),
        ("tt5", None, 45, None),
    ]
    runtime = estimates.episode_runtime(*map(F.col, "abcd"), exempt_ids)
    ddl = "a string, b string, c int, d int"
    assert evaluate(spark, ddl, rows, runtime) == [64, second, None, 45, 45]


def test_trigram_containment(spark):
    cases = {
        ("LONG road!", "The Long Road"): 1.0,
        ("abcd", "xabcx"): 0.5,
        ("aaaab", "aaa"): 0.5,
        ("𠮷a𠮷b", "𠮷a𠮷c"): 0.5,
        ("Up", "Upstream"): 1.0,
        ("Up", "Down"): 0.0,
        ("été", "ete"): 0.0,
        ("?!", "Down"): None,
        ("Up", None): None,
    }
    score = text.trigram_containment(
        text.match_key(F.col("a")), text.match_key(F.col("b"))
    )
    assert evaluate(spark, "a string, b string", cases, score) == list(cases.values())
