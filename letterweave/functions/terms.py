"""Parse RDF terms into typed values. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from letterweave.functions.dates import try_parse_date
from letterweave.functions.values import record, split_list
from letterweave.vocabulary import STANDARD_NAMESPACES

# An XSD datatype name starts with either the prefix or the full namespace IRI.
XSD_PREFIX = "xsd:"
XSD_NAMESPACE = STANDARD_NAMESPACES[XSD_PREFIX]

# Lexical forms of the datatypes.
INTEGER = r"\A[+-]?\d+\z"
DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
DATE = r"\A\d{4}-\d{2}-\d{2}"
DATE_TIME = DATE + r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

# The latest day that is valid in every month.
FALLBACK_DAY = "28"

VALUE_FIELDS = ("text_value", "int_value", "float_value", "date_value", "list_value")


def is_xsd(datatype: Column, name: str) -> Column:
    """Check whether a datatype is the named XSD type, prefixed or as a full IRI. False for null."""
    return datatype.eqNullSafe(XSD_PREFIX + name) | datatype.eqNullSafe(
        XSD_NAMESPACE + name
    )


def to_integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def to_date(text: Column) -> Column:
    return F.when(text.rlike(DATE + r"\z"), try_parse_date(text))


def leading_year(text: Column) -> Column:
    """Extract the leading four-digit year as a string, or null if there is none."""
    return F.when(text.rlike(r"\A\d{4}"), text.substr(1, 4))


def parse_exact_date(date_time: Column) -> Column:
    """Parse the date from a well-formed dateTime with no time zone."""
    return F.when(date_time.rlike(DATE_TIME), try_parse_date(date_time.substr(1, 10)))


def repair_date(date_time: Column) -> Column:
    """Return a fallback date in the same month for a dateTime with a valid year and month."""
    fallback_date = F.concat(date_time.substr(1, 8), F.lit(FALLBACK_DAY))
    return F.when(date_time.rlike(DATE), try_parse_date(fallback_date))


def date_time_to_date(date_time: Column) -> Column:
    return F.coalesce(parse_exact_date(date_time), repair_date(date_time))


def any_date(text: Column) -> Column:
    """Parse a date from a string in either date or dateTime format."""
    return F.when(text.rlike(DATE + r"\z"), try_parse_date(text)).otherwise(
        date_time_to_date(text)
    )


def term_text(term: Column) -> Column:
    """Return a term's text. In untyped terms, U+0001 marks a lost character and becomes ``?``."""
    value = term["value"]
    cleaned = F.replace(value, F.lit("\x01"), F.lit("?"))
    return F.when(term["datatype"].isNull(), cleaned).otherwise(value)


def term_as(term: Column, target_type: DataType) -> Column:
    """Convert a term's value to ``target_type``, regardless of its RDF datatype."""
    parsers = {
        "bigint": to_integer,
        "double": to_decimal,
        "date": any_date,
        "array<string>": split_list,
    }
    type_name = target_type.simpleString()
    if type_name == "string":
        return term_text(term)
    if type_name not in parsers:
        raise ValueError(f"a term cannot be read as {type_name}")
    return parsers[type_name](term["value"])


def term_as_string(term: Column) -> Column:
    """Return a term's text, normalising integers so that they match across archives."""
    integer_text = to_integer(term["value"]).cast("string")
    return F.when(is_xsd(term["datatype"], "integer"), integer_text).otherwise(
        term_text(term)
    )


def typed_term(term: Column) -> Column:
    """Return a struct of a term's datatype and ``VALUE_FIELDS``, with at most one value set."""
    datatype, value = term["datatype"], term["value"]
    is_int, is_decimal, is_date, is_datetime, is_str = (
        is_xsd(datatype, name)
        for name in ("integer", "decimal", "date", "dateTime", "string")
    )
    return record(
        datatype=datatype,
        text_value=F.when(
            ~(is_int | is_decimal | is_date | is_datetime | is_str), term_text(term)
        ),
        int_value=F.when(is_int, to_integer(value)),
        float_value=F.when(is_decimal, to_decimal(value)),
        date_value=F.when(is_date, to_date(value)).when(
            is_datetime, date_time_to_date(value)
        ),
        list_value=F.when(is_str, split_list(value)),
    )
