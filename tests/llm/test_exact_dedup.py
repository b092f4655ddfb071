from collections import Counter

from pyspark.sql import functions as F

from letterweave.llm import exact_dedup
from tests.compare import assert_rows
from tests.llm.corpora import create_local_df, generate_text, with_conflicting_columns


def make_common_prefix_texts():
    """Return rows whose texts cannot be partitioned by prefix; a third are duplicates of one text."""
    return [
        (n, f"{generate_text(0, 40)} {0 if n % 3 == 0 else n % 97}") for n in range(600)
    ]


def test_merges_duplicate_groups_across_partitions_and_batches(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "13")
    rows = make_common_prefix_texts()
    group_sizes = Counter(text for _, text in rows)
    first_ids = {text: n for n, text in reversed(rows)}
    marked_df = exact_dedup.mark_exact_duplicates(
        with_conflicting_columns(create_local_df(spark, rows))
    )
    assert_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept", "content"),
        [
            (n, first_ids[text], group_sizes[text], n == first_ids[text], "content")
            for n, text in rows
        ],
    )


def test_large_duplicate_group_is_split_across_range_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", "12")
    docs = create_local_df(spark, make_common_prefix_texts())
    ranked_df = docs.select(
        F.struct("*").alias("row"), F.struct("doc_id").alias("rank")
    )
    sorted_df = exact_dedup._sort_by_content(
        ranked_df, F.col("row.text").cast("binary"), ["doc_id"]
    )
    partition_sizes = Counter(row.number >> 33 for row in sorted_df.collect())
    assert max(partition_sizes.values()) < 100


def test_keeps_one_unchanged_row_per_duplicate_group(spark, as_if_large):
    rows = [(1, "a b")] * 50 + [(None, "c"), (2, "c"), (3, None), (4, " "), (1, "d")]
    docs = with_conflicting_columns(create_local_df(spark, rows))
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [(1, "a b"), (None, "c"), (3, None), (1, "d")]
    assert_rows(
        deduped_df.select("doc_id", "text", "kept"),
        [(*row, "kept") for row in expected],
    )
