from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from letterweave.functions.dates import DAY, MISSING, OTHER, YEAR, YEAR_RANGE, year_span
from letterweave.operators.cleaning import normalize_dates
from letterweave.plans import cleaning, cleaning_sql
from tests.builders import letter, table, write_data_folder
from tests.compare import assert_matches_sql, assert_rows

CASES = {
    "s.a.": (OTHER, "s.a."),
    "": (OTHER, ""),
    "\u00a0 1850\t\n": (YEAR, "1850"),
    "[1850]": (YEAR, "1850"),
    "7.3.[1850]": (YEAR, "1850"),
    "1849 [1850]": (YEAR, "1849"),
    "1850, s.a.": (YEAR, "1850"),
    "1850, s. a.": (YEAR, "1850"),
    "1850,s.a. (copy)": (YEAR, "1850"),
    "1850 - 1855": (YEAR_RANGE, "1850-1855"),
    "1850\u00a0–\u00a01855": (YEAR_RANGE, "1850-1855"),
    "1850, 1852, 1860": (YEAR_RANGE, "1850-1852"),
    "0000-1870": (YEAR_RANGE, "0-1870"),
    "1850-55": (YEAR_RANGE, "1850-1855"),
    "1850-03": (YEAR_RANGE, "1850-1803"),
    "1850-55, s.a.": (YEAR_RANGE, "1850-1855"),
    "1850-03-07 00:00:00": (DAY, "07-03-1850"),
    "1850.3.7": (DAY, "07-03-1850"),
    "1850/3/7": (DAY, "07-03-1850"),
    "1850\\3\\7": (DAY, "07-03-1850"),
    "7.3.1850": (DAY, "07-03-1850"),
    "1852-02-29": (DAY, "29-02-1852"),
    "1844-12-31": (DAY, "31-12-1844"),
    "1582-10-10": (DAY, "10-10-1582"),
    "1900-02-29": (YEAR, "1900"),
    "1850-00-00": (YEAR, "1850"),
    "1850-3.7": (YEAR, "1850"),
    "0000-01-01": (YEAR, "0000"),
    "0.0.1850": (YEAR, "0.0.1850"),
    "1850 3 7": (OTHER, "1850 3 7"),
    "07-03-1850": (OTHER, "07-03-1850"),
    "1850 00:00:00": (OTHER, "1850"),
    "1850ä1855": (OTHER, "1850ä1855"),
    "\u0661\u0668\u0665\u0660": (OTHER, "\u0661\u0668\u0665\u0660"),
    None: (None, None),
}


def dated(spark, raw_dates, **options):
    df = table(spark, "letter_edges", [{"date": text} for text in raw_dates])
    return normalize_dates(df.withColumn("raw", F.col("date")), **options)


@pytest.fixture(scope="module")
def parsed(spark):
    return {row.raw: (row.date_type, row.date) for row in dated(spark, CASES).collect()}


@pytest.mark.parametrize("text", CASES)
def test_classifies_and_normalizes_dates(parsed, text):
    assert parsed[text] == CASES[text]


def test_label_missing_marks_null_dates_as_missing(spark):
    df = dated(spark, [None, ""], label_missing=True)
    assert_rows(df.select("date_type", "date"), [(MISSING, None), (OTHER, "")])


def test_year_spans(spark):
    df = dated(
        spark,
        ["7.3.1850", "[1851]", "1850-03", "0000-1870", "0.0.1850", "1850 00:00:00"],
    )
    spans = [
        (1850, 1850),
        (1851, 1851),
        (1850, 1803),
        (0, 1870),
        (None, None),
        (None, None),
    ]
    assert_rows(df.select(*year_span(F.col("date_type"), F.col("date"))), spans)


@given(st.lists(st.dates(), min_size=30, max_size=30))
def test_full_date_formats_normalize_to_canonical_format(spark, dates):
    formats = (
        "{y:04}-{m:02}-{d:02}",
        "{y:04}.{m}.{d}",
        "{y:04}/{m}/{d} 00:00:00",
        " {d}.{m}.{y:04} ",
    )
    expected = [
        (
            fmt.format(y=date.year, m=date.month, d=date.day),
            DAY,
            f"{date:%d-%m}-{date.year:04}",
        )
        for date in dates
        for fmt in formats
    ]
    df = dated(spark, [text for text, _, _ in expected])
    assert_rows(df.select("raw", "date_type", "date"), expected)


def test_fuzzed_dates_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    numbers = [
        "1850",
        "1850",
        "0000",
        "1852",
        "[1849]",
        "2",
        "02",
        "29",
        "31",
        "0",
        "55",
        "185012",
    ]
    separators = [*"-./\\ ,–_ä\n\r\u00a0\u2028", " - ", ", ", " 00:00:00", ""]
    suffixes = ["", "", "", " 00:00:00", ", s.a.", ",s. a.", ", sxa\r", "?", "\u3000"]
    raw_dates = [
        rng.choice(numbers)
        + "".join(
            rng.choice(separators) + rng.choice(numbers)
            for _ in range(rng.randrange(3))
        )
        + rng.choice(suffixes)
        for _ in range(30_000)
    ]
    data_dir = write_data_folder(
        tmp_path, letter_edges=[letter("e", "a", "b", date=d) for d in raw_dates]
    )
    assert_matches_sql(
        cleaning.normalize_dates(spark, data_dir),
        cleaning_sql.NORMALIZE_DATES,
        data_dir,
    )


def test_date_type_filter_does_not_duplicate_parsing_expressions(spark, small_data):
    edges = normalize_dates(spark.read.parquet(f"{small_data}/letter_edges.parquet"))

    def count_rlike(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE")

    assert (
        count_rlike(edges.filter(F.col("date_type") == DAY)) == count_rlike(edges) > 0
    )
