"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage
except the last preserves the input schema. See each stage's operator for how it handles nulls,
blank or very long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letterweave.llm import jobs
from letterweave.llm.exact_dedup import drop_exact_duplicates
from letterweave.llm.jaccard_join import drop_near_duplicates
from letterweave.llm.mixing import MixConfig, cycled_weights, mix_sources
from letterweave.llm.toxicity import drop_toxic
from letterweave.sources.scratch import ScratchDir, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    The model is trained on the labels in ``sf_dir``. Documents with no words are kept.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Null and blank texts compare equal."""
    return drop_exact_duplicates(docs, prefer=[jobs.longest_first()])


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with source weights cycling through 5, 2 and 1, up to three copies per document."""
    return mix_sources(docs, MixConfig(cycled_weights(docs, jobs.SOURCE_WEIGHTS)))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with digests of the ids and decoded text. Nulls have no tokens."""
    return jobs.round_trip(docs, jobs.read_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("bpe_round_trip", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables():
            docs = scratch.finish(stage(spark, docs, sf_dir))
    return docs
