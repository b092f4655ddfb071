"""Remove lines repeated across many of a site's pages, using only built-in Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letterweave.llm.text import WHITE_SPACE
from letterweave.operators.shuffles import lookup, salted_lookup
from letterweave.sources.scratch import ScratchDir

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3


def _line_hash(line: Column) -> Column:
    content = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(content != "", F.xxhash64(content))


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    """Remove the lines at the sorted ``positions`` in linear time by slicing between them."""
    slices = F.zip_with(
        F.array_prepend(positions, -1),
        F.array_append(positions, F.size(lines)),
        lambda prev_pos, next_pos: F.slice(
            lines, prev_pos + 2, next_pos - prev_pos - 1
        ),
    )
    return F.flatten(slices)


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each host's boilerplate lines from its pages, and add ``n_lines`` and ``n_dropped``.

    A line is boilerplate if it appears on more than ``ratio`` of the host's pages and on at least
    ``min_pages`` of them, which protects small hosts. Lines are split on line feeds, trimmed of
    whitespace and compared by a 64-bit hash; the text itself is shuffled at most once.
    ``host`` is a column or an expression such as ``url_host("url")``.

    Blank lines are always kept. A null text stays null and has no lines, but counts as a page. Null
    hosts are grouped together, and ids may be null. Duplicate rows count as separate pages. Other
    columns are preserved unless an added column has the same name. Empty input returns no rows.
    """
    scratch = ScratchDir(pages.sparkSession, "line-dedup")
    host = F.col(host) if isinstance(host, str) else host
    lines = F.split(text_column, "\n")
    key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(host, text_column).alias("content")
    )
    hashes = F.transform(lines, _line_hash)
    hashed = scratch.save(
        pages.select(key, host, hashes).toDF("page", "host", "lines")
    ).rows

    host_totals = scratch.save(
        hashed.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    repeated_lines = (
        hashed.select(
            "host", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_stats = salted_lookup(
        repeated_lines, host_totals, ["host"], "host_pages", spread=["line"]
    )
    boilerplate = scratch.save(
        line_stats.filter(F.col("pages") / F.col("host_pages") > ratio)
    )

    page_lines = hashed.select(
        "page", "host", F.posexplode("lines").alias("position", "line")
    )
    matched_lines = salted_lookup(
        page_lines.dropna(subset="line"),
        boilerplate,
        ["host", "line"],
        "pages",
        ["page"],
        "semi",
    )
    to_drop = scratch.save(
        matched_lines.groupBy("page").agg(
            F.sort_array(F.collect_set("position")).alias("dropped")
        )
    )
    scratch.keep_only(to_drop)

    keyed = pages.select(F.struct("*"), key, lines).toDF("row", "page", "lines")
    cleaned_text = F.array_join(
        _remove_lines_at(F.col("lines"), F.col("dropped")), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("row")[text_column]).otherwise(
        cleaned_text
    )
    row = (
        F.col("row")
        .withField(text_column, text)
        .withField(
            "n_lines", F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint")
        )
        .withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint")
        )
    )
    return (
        lookup(keyed, to_drop.for_join(), ["page"], "left")
        .select(row.alias("r"))
        .select("r.*")
    )
