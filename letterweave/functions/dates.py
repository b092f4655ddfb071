"""Classify free-text historical dates by precision and normalise their format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from letterweave.functions.values import record

DAY = "YYYY.MM.DD"
YEAR = "YYYY"
YEAR_RANGE = "YYYY-YYYY"
OTHER = "OTHER"
MISSING = "MISSING"

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
MIDNIGHT = " 00:00:00"

# Patterns for the supported date formats. Whitespace includes all Unicode whitespace, and a
# separator is any non-word character. "s.a." stands for "sine anno".
OPTIONAL_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]*"
DATE_SEPARATOR = r"[^\p{L}\p{N}_]"
YEAR_ONLY = rf"(?d)^\d{{4}}$|\[\d{{4}}\]$|^\d{{4}},{OPTIONAL_WHITE_SPACE}s. ?a."
FULL_RANGE = rf"(?d)^\d{{4}}{OPTIONAL_WHITE_SPACE}{DATE_SEPARATOR}{OPTIONAL_WHITE_SPACE}(\d{{4}})"
SHORT_RANGE = rf"(?d)^\d{{4}}{OPTIONAL_WHITE_SPACE}{DATE_SEPARATOR}{OPTIONAL_WHITE_SPACE}(\d{{2}})(?:,{OPTIONAL_WHITE_SPACE}s.a.)?$"
YEAR_FIRST = r"(?d)^\d{4}([-./\\])\d{1,2}\1\d{1,2}$"
YEAR_FIRST_ANY_SEPARATOR = (
    rf"(?ds)^(?=.*[-./\\])\d{{4}}{DATE_SEPARATOR}\d{{1,2}}{DATE_SEPARATOR}\d{{1,2}}$"
)
DAY_FIRST = r"(?d)^(\d{1,2})\.(\d{1,2})\.(\d{4})$"


def strip_whitespace(text: Column) -> Column:
    """Trim surrounding Unicode whitespace, with a fast path because most values have none."""
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def try_parse_date(year_month_day: Column) -> Column:
    """Parse a ``yyyy-M-d`` string, returning null if it is not a valid calendar date."""
    return F.when(~year_month_day.startswith("0000"), year_month_day.try_cast("date"))


def strip_midnight(text: Column) -> Column:
    """Remove the midnight time component that spreadsheets append to dates."""
    return F.replace(text, F.lit(MIDNIGHT))


def to_year_month_day(text: Column) -> Column:
    """Reformat a full date string as ``yyyy-M-d``, returning null if no format matches."""
    hyphenated = F.replace(text, text.substr(5, 1), F.lit("-"))
    reordered = F.regexp_replace(text, DAY_FIRST, "$3-$2-$1")
    return F.when(text.rlike(YEAR_FIRST), hyphenated).when(
        text.rlike(DAY_FIRST), reordered
    )


def classify_date(text: Column, date_part: Column, iso_date: Column) -> Column:
    """Return a date's precision and normalised value as ``struct<date_type, date>``.

    ``text`` is the trimmed date string, ``date_part`` is that string without the midnight time
    component, and ``iso_date`` is the parsed date as ``yyyy-MM-dd``, if valid. Full dates are
    formatted as ``dd-MM-yyyy``, years as ``yyyy`` and ranges as ``yyyy-yyyy``. A full date that is
    not a valid calendar date falls back to year precision.
    """

    def build_date(date_type: str, date: Column) -> Column:
        return record(date_type=F.lit(date_type), date=date)

    def build_year_range(end_year: Column) -> Column:
        years = (
            year.cast("int").cast("string") for year in (text.substr(1, 4), end_year)
        )
        return build_date(YEAR_RANGE, F.concat_ws("-", *years))

    full_date = F.concat_ws(
        "-", iso_date.substr(9, 2), iso_date.substr(6, 2), iso_date.substr(1, 4)
    )
    expanded_end_year = F.concat(
        text.substr(1, 2), F.regexp_extract(text, SHORT_RANGE, 1)
    )
    return (
        F.when(iso_date.isNotNull(), build_date(DAY, full_date))
        .when(
            text.rlike(YEAR_ONLY), build_date(YEAR, F.regexp_extract(text, r"\d{4}", 0))
        )
        .when(
            text.rlike(FULL_RANGE),
            build_year_range(F.regexp_extract(text, FULL_RANGE, 1)),
        )
        .when(text.rlike(SHORT_RANGE), build_year_range(expanded_end_year))
        .when(
            date_part.rlike(YEAR_FIRST_ANY_SEPARATOR),
            build_date(YEAR, date_part.substr(1, 4)),
        )
        .when(date_part.rlike(DAY_FIRST), build_date(YEAR, date_part))
        .when(text.isNotNull(), build_date(OTHER, date_part))
    )


def year_span(date_type: Column, date: Column) -> tuple[Column, Column]:
    """Return the start and end years of a normalised date, or nulls if it has no year."""

    def extract_year(index: int) -> Column:
        return (
            F.when(date_type == DAY, date.substr(7, 4))
            .when(date_type == YEAR_RANGE, F.substring_index(date, "-", index))
            .when((date_type == YEAR) & (F.length(date) == 4), date)
            .cast("int")
        )

    return extract_year(1), extract_year(-1)


def format_pattern(text: Column) -> Column:
    """Return a format mask with ``9`` for each digit and ``a`` for each run of letters."""
    return F.regexp_replace(F.translate(text, "012345678", "999999999"), r"\p{L}+", "a")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
