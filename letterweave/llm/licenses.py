"""Detect license text by diagonal voting, using only built-in Spark SQL functions.

Each word trigram is hashed and joined to the templates. A hit at word ``position`` of a text and
word ``offset`` of a template votes for the diagonal ``position - offset``. An exact match puts all
its votes on one diagonal; each inserted or deleted word shifts later votes to an adjacent one.
Every run of diagonals within the template's edit budget is merged into a candidate span, and spans
are ranked by word-level edit distance. The templates are broadcast, so only hits are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letterweave.llm.license_templates import TEMPLATES, Template
from letterweave.llm.text import ascii_lower, empty_if_null
from letterweave.operators.shuffles import lookup

# Digits, ASCII letters and all non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
GRAM_WORDS = 3
MAX_TEMPLATE_WORDS = 20_000
MAX_BROADCAST_WORDS = 500_000
# Base code point for encoding each distinct word of a template as a single character.
FIRST_SYMBOL = 0x4E00
UNMATCHED_SYMBOL = "?"


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(ascii_lower(empty_if_null(text)), F.lit(WORD), 0)


def _explode_ngrams(
    df: DataFrame, position_column: str, ngram_column: str
) -> DataFrame:
    """Explode the ``words`` column into one row per n-gram of ``GRAM_WORDS`` words."""
    count = F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(0))
    shifted = (
        F.slice("words", n + 1, count).alias(f"word_{n}") for n in range(GRAM_WORDS)
    )
    ngrams = F.posexplode(F.arrays_zip(*shifted)).alias(position_column, ngram_column)
    return df.select("*", ngrams).drop("words")


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a DataFrame of ``template``, ``label``, ``min_score``, ``words`` and ``spelling``.

    ``spelling`` encodes the template as one character per word.
    """
    lengths = [
        len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", t.text)) for t in templates
    ]
    if not lengths or min(lengths) < GRAM_WORDS or max(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates of {GRAM_WORDS} to {MAX_TEMPLATE_WORDS} words"
        )
    if sum(lengths) > MAX_BROADCAST_WORDS:
        raise ValueError(
            f"the templates have more than {MAX_BROADCAST_WORDS} words in all"
        )

    def encode_word(word: Column) -> Column:
        code_point = F.array_position("words", word) + FIRST_SYMBOL
        return F.decode(F.unhex(F.hex(code_point)), "UTF-16BE")

    entries = (
        F.struct(F.lit(index), F.lit(t.label), F.lit(float(t.min_score)), F.lit(t.text))
        for index, t in enumerate(templates)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.inline(F.array(*entries)).alias("template", "label", "min_score", "words")
        )
        .withColumn("words", _words("words"))
        .withColumn("spelling", F.array_join(F.transform("words", encode_word), ""))
    )


def _match_diagonals(texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Aggregate votes and matched (position, symbol) pairs by text, template and diagonal."""
    # Each word of drift costs an edit, so a span that drifts further cannot reach ``min_score``.
    max_edits = F.try_divide(
        F.length("spelling") * (1 - F.col("min_score")), F.col("min_score")
    )
    template_ngrams = _explode_ngrams(templates_df, "offset", "expected").select(
        F.xxhash64("expected").alias("hash"),
        "template",
        "offset",
        "expected",
        F.substring("spelling", F.col("offset") + 1, GRAM_WORDS).alias("symbols"),
        (F.length("spelling") - GRAM_WORDS + 1).alias("possible"),
        F.least(F.ceil(max_edits), F.lit(2**31 - 1)).alias("drift"),
    )
    ngrams = _explode_ngrams(
        texts.select("key", _words("text").alias("words")), "position", "gram"
    )
    hits = ngrams.withColumn("hash", F.xxhash64("gram")).join(
        F.broadcast(template_ngrams), "hash"
    )
    is_match = F.col("gram") == F.col("expected")
    matched = (
        F.struct(
            (F.col("position") + n).alias("at"),
            F.substring("symbols", n + 1, 1).alias("is"),
        )
        for n in range(GRAM_WORDS)
    )
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    return hits.groupBy("key", "template", "possible", "drift", diagonal).agg(
        F.count_if(is_match).alias("votes"),
        F.flatten(F.collect_set(F.when(is_match, F.array(*matched)))).alias("matched"),
    )


def _merged(diagonals: DataFrame) -> DataFrame:
    """Merge each run of diagonals (``low`` to ``high``) within the ``drift`` limit into a span.

    A diagonal with all possible votes is a full match and forms its own span.
    """
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_full_match = F.size("matched") == F.col("possible") * GRAM_WORDS
    is_within_drift = F.col("diagonal") - F.lag("diagonal").over(window) <= F.col(
        "drift"
    )
    extends_chain = (
        is_within_drift & ~is_full_match & ~F.lag(is_full_match).over(window)
    )
    chain = F.col("chain")
    run = F.slice("reach", 1, F.col("size"))

    def slice_within_drift(first: Column, index: Column) -> Column:
        following = F.slice(
            chain, index + 1, F.least(F.col("drift") + 1, F.size(chain) - index)
        )
        return F.filter(
            following, lambda last: last.diagonal - first.diagonal <= F.col("drift")
        )

    return (
        diagonals.filter(F.col("votes") > 0)
        .withColumn("opens", ~F.coalesce(extends_chain, F.lit(False)))
        .withColumn("number", F.count_if("opens").over(window))
        .groupBy("key", "template", "drift", "number")
        .agg(
            F.sort_array(F.collect_list(F.struct("diagonal", "matched"))).alias("chain")
        )
        .select(
            "key",
            "template",
            F.explode(F.transform(chain, slice_within_drift)).alias("reach"),
        )
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.size("reach"))))
        .select(
            "key",
            "template",
            F.element_at(run, 1)["diagonal"].alias("low"),
            F.element_at(run, -1)["diagonal"].alias("high"),
            F.sort_array(F.array_distinct(F.flatten(run["matched"]))).alias("matched"),
        )
    )


def _filter_by_edit_distance(spans: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep spans whose word-level edit similarity to the template is at least ``min_score``."""
    matched = F.col("matched")

    def pad_gap(word: Column, index: Column) -> Column:
        gap = F.when(
            index > 0, word["at"] - F.get(matched, index - 1)["at"] - 1
        ).otherwise(0)
        return F.concat(F.repeat(F.lit(UNMATCHED_SYMBOL), gap), word["is"])

    max_length = F.greatest(F.length("found"), F.length("spelling"))
    return (
        spans.join(F.broadcast(templates_df.drop("words")), "template")
        .filter(F.size(matched) / F.length("spelling") >= F.col("min_score"))
        .withColumn("found", F.array_join(F.transform(matched, pad_gap), ""))
        .withColumn(
            "score", (max_length - F.levenshtein("found", "spelling")) / max_length
        )
        .filter(F.col("score") >= F.col("min_score"))
        .withColumn("first_word", F.element_at(matched, 1)["at"].cast("bigint"))
        .withColumn("last_word", F.element_at(matched, -1)["at"].cast("bigint"))
    )


def _select_best_spans(spans: DataFrame) -> DataFrame:
    """Collect each text's sorted ``spans``, keeping the best of those that share a diagonal."""
    span = F.struct("first_word", "last_word", "template", "label", "score").alias(
        "span"
    )
    rank = F.struct(-F.col("score"), F.col("high") - F.col("low")).alias("rank")
    ranked = F.sort_array(
        F.collect_list(F.struct(rank, "template", "low", "high", span))
    )

    def append_if_disjoint(acc: Column, new: Column) -> Column:
        def overlaps(old: Column) -> Column:
            return (
                (old.template == new.template)
                & (old.low <= new.high)
                & (new.low <= old.high)
            )

        return F.when(F.exists(acc, overlaps), acc).otherwise(
            F.concat(acc, F.array(new))
        )

    best = F.aggregate("ranked", F.slice("ranked", 1, 0), append_if_disjoint)["span"]
    grouped = spans.groupBy("key").agg(ranked.alias("ranked"))
    return grouped.select("key", F.sort_array(F.array_distinct(best)).alias("spans"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and the ``spans`` that match a template, in text order.

    A span has zero-based ``first_word`` and ``last_word`` positions, the ``template`` index and
    ``label``, and a ``score``, which is 1 if and only if the match is word for word. Case and ASCII
    punctuation are ignored. Overlapping matches are all returned.

    Null and empty texts have no words and no spans. Ids may be null, and duplicate rows each get
    the same result. Other columns are ignored, and empty input returns no rows.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content")
    )
    texts = docs.select(key.alias("key"), empty_if_null(text_column).alias("text"))
    spans = _select_best_spans(
        _filter_by_edit_distance(
            _merged(_match_diagonals(texts, templates_df)), templates_df
        )
    )
    word_counts = texts.select(
        "key", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n")
    )
    return lookup(word_counts, spans, ["key"], "left").select(
        F.col("key.id").alias(id_column),
        F.col("n").alias("n_words"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
