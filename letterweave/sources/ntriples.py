"""N-Triples reader. Lines are parsed independently, so a file can be split across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.functions.values import record

NOT_UTF8 = "not UTF-8"
INVALID_STATEMENT = "not a subject, a predicate, an object and a full stop"

# The terminals of the N-Triples grammar. Surrogates are accepted only in pairs.
_HEX = "[0-9A-Fa-f]"
_CODE_POINT = (
    rf"\\u[Dd][89ABab]{_HEX}{{2}}\\u[Dd][C-Fc-f]{_HEX}{{2}}"
    rf"|\\(?:u|U0000)(?![Dd][89A-Fa-f]){_HEX}{{4}}|\\U00(?:0[1-9A-Fa-f]|10){_HEX}{{4}}"
)
_IRI = rf'<(?:[^\x00-\x20<>"\\]++|{_CODE_POINT})*+>'
_BLANK_NODE = r"_:[\p{L}\p{N}_](?:[\p{L}\p{M}\p{N}_:.-]*[\p{L}\p{M}\p{N}_:-])?"
_STRING = rf'"(?:[^"\\]++|\\[tbnrf"\x27\\]|{_CODE_POINT})*+"'
_LANGUAGE = "@[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_WHITESPACE = r"[ \t]*+"
_LINE_END = rf"{_WHITESPACE}(?s:#.*)?\z"
STATEMENT = (
    rf"\A{_WHITESPACE}(?:{_IRI}|{_BLANK_NODE}){_WHITESPACE}{_IRI}{_WHITESPACE}"
    rf"(?:{_IRI}|{_BLANK_NODE}|{_STRING}(?:\^\^{_IRI}|{_LANGUAGE})?){_WHITESPACE}\.{_LINE_END}"
)
NEXT_TERM = rf"\G[ \t^]*+({_IRI}|{_BLANK_NODE}|{_STRING}|{_LANGUAGE})"


def _unescape(text: Column) -> Column:
    def decode_token(token: Column) -> Column:
        hex_digits = F.translate(token, "\\uU", "")
        hex_with_bom = F.concat(F.lit("0000FEFF"), hex_digits)
        return (
            F.when(token.startswith("\\u"), F.decode(F.unhex(hex_digits), "UTF-16BE"))
            .when(token.startswith("\\U"), F.decode(F.unhex(hex_with_bom), "UTF-32"))
            .when(
                token.startswith("\\"),
                F.translate(token.substr(2, 1), "tbnrf", "\t\b\n\r\f"),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(rf"[^\\]++|{_CODE_POINT}|\\."), 0)
    return F.when(
        text.contains("\\"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def _parse_term(term: Column) -> Column:
    """Parse a term into a struct of its first character (``mark``) and decoded value (``text``)."""
    prefix = term.substr(1, 1)
    text = (
        F.when(prefix == "_", term)
        .when(prefix == "@", F.substr(term, F.lit(2)))
        .otherwise(_unescape(F.substring(term, 2, F.length(term) - 2)))
    )
    return record(mark=prefix, text=text)


def read_ntriples(spark: SparkSession, *paths: str) -> DataFrame:
    """Parse each line into triple columns, keeping its source ``file`` and ``line`` text.

    Malformed lines have a non-null ``reason``. Comments and empty lines are skipped.
    """
    line = F.col("line")
    reason = F.when(~F.is_valid_utf8(line), NOT_UTF8).when(
        ~line.rlike(STATEMENT), INVALID_STATEMENT
    )
    terms = F.transform(F.regexp_extract_all(line, F.lit(NEXT_TERM), 1), _parse_term)
    subject, predicate, obj, literal_suffix = (
        F.get("terms", index) for index in range(4)
    )
    object_kind = F.when(obj["mark"] == "<", "uri").when(obj["mark"] == "_", "bnode")
    return (
        spark.read.text(list(paths))
        .select(
            F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
        )
        .filter(~line.rlike(rf"\A{_LINE_END}"))
        .withColumn("reason", reason)
        .withColumn("terms", F.when(F.col("reason").isNull(), terms))
        .select(
            subject["text"].alias("s"),
            predicate["text"].alias("p"),
            obj["text"].alias("o"),
            object_kind.otherwise("literal").alias("o_kind"),
            F.when(literal_suffix["mark"] == "<", literal_suffix["text"]).alias(
                "datatype"
            ),
            F.when(literal_suffix["mark"] == "@", literal_suffix["text"]).alias("lang"),
            "file",
            F.make_valid_utf8(line).alias("line"),
            "reason",
        )
    )
