"""Jobs that run the corpus operators on a data folder.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding) as ``<table>.parquet``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letterweave.llm import bpe, html_extraction, mixing, toxicity
from letterweave.llm.exact_dedup import mark_exact_duplicates
from letterweave.llm.jaccard_join import jaccard_components
from letterweave.llm.license_templates import BASE_PHRASES
from letterweave.llm.licenses import scan_licenses
from letterweave.llm.line_dedup import drop_boilerplate_lines
from letterweave.llm.text import empty_if_null
from letterweave.llm.token_counts import count_tokens
from letterweave.llm.top_k import top_inner_products
from letterweave.llm.vocabulary import Vocabulary
from letterweave.sources.readers import DataFolder
from letterweave.sources.tables import read_table

QUANTISATION_STEPS = 1024
QUERY_SAMPLE_INTERVAL = 100
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, DataFolder(spark, data_dir).path(name))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer at ``path``, defaulting to the 50k tokenizer in ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def longest_first() -> Column:
    """Return a sort key that prefers the longest duplicate, which has the most whitespace."""
    return -F.length(empty_if_null("text"))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the folder's labelled documents, excluding the holdout set."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), labels)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text."""
    n_tokens = F.size("encoding.token_ids").cast("bigint").alias("n_tokens")
    return bpe.round_trip(docs, vocabulary).select("doc_id", n_tokens, "encoding.*")


def top_k_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for every hundredth quantised vector."""

    def quantise(x: Column) -> Column:
        return F.when(
            F.abs(x) < math.inf, F.floor(x.cast("double") * QUANTISATION_STEPS)
        )

    vectors = table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_inner_products(queries, vectors, k).withColumnRenamed(
        "match_id", "vec_id"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip each site's boilerplate lines from its documents, using ``source`` as the host."""
    cleaned = drop_boilerplate_lines(table(spark, data_dir, "documents"), host="source")
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it quotes, and locate the base phrases."""

    def format_labels(spans_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{spans_column}.label")), ","
        )

    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))
    scanned = scan_licenses(table(spark, data_dir, "documents"))
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counted = count_tokens(
        table(spark, data_dir, "documents"), read_vocabulary(tokenizer)
    )
    return counted.select(
        "doc_id",
        F.octet_length(empty_if_null("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix with source weights cycling through 5, 2 and 1."""
    docs = table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.MixConfig(mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "source", "copies"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark one per group to keep."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_exact_duplicates(docs, prefer=[longest_first()], columns=["doc_id"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on labels derived from markup."""
    pages = table(spark, data_dir, "pages")
    labelled = html_extraction.label_by_markup(html_extraction.training_sample(pages))
    texts = html_extraction.extract_main_text(
        pages, html_extraction.fit_content_model(labelled)
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    docs = table(spark, data_dir, "documents")
    return round_trip(docs, read_vocabulary(tokenizer)).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those in the holdout set."""
    docs = table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


JOBS = (
    top_k_search,
    line_dedup,
    license_scan,
    ngram_jaccard_join,
    token_counts,
    source_mix,
    exact_dedup,
    html_main_text,
    bpe_round_trip,
    toxicity_scores,
)
