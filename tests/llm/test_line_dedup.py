from pyspark.sql import functions as F

from letterweave.llm.line_dedup import drop_boilerplate_lines
from letterweave.llm.text import url_host
from tests.compare import assert_rows
from tests.llm.corpora import create_local_df, with_conflicting_columns

PAGES_SCHEMA = "doc_id long, url string, text string"


def test_detects_boilerplate_lines_per_host(spark, as_if_large):
    shop_rows = [
        (n, "https://u@Shop.example:80/p", f"Menu\nitem {n}\n\n Menu\r")
        for n in range(40)
    ]
    blog_rows = [
        (n, "http://blog.example", "Menu" if n < 50 else f"post {n}")
        for n in range(40, 60)
    ]
    edge_case_rows = [
        (None, None, "x\ny"),
        (None, None, "x\ny"),
        (None, "no url", "x"),
        (7, None, None),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, shop_rows + blog_rows + edge_case_rows, PAGES_SCHEMA)
    )
    cleaned_df = drop_boilerplate_lines(pages, url_host("url"), ratio=0.5)

    assert cleaned_df.columns == [*pages.columns, "n_lines", "n_dropped"]
    assert_rows(
        cleaned_df.filter(F.col("lines") == "lines").select(
            "doc_id", "text", "n_lines", "n_dropped"
        ),
        [(n, f"item {n}\n", 4, 2) for n in range(40)]
        + [(n, text, 1, 0) for n, _, text in blog_rows]
        + [(None, "y", 2, 1), (None, "y", 2, 1), (None, "", 1, 1), (7, None, 0, 0)],
    )


def test_counts_lines_once_per_page_and_drops_large_boilerplate(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    rows = [(n, "h", f"{boilerplate}\nown {n}\nown {n}\nown {n}") for n in range(3)]
    cleaned_df = drop_boilerplate_lines(
        create_local_df(spark, rows, PAGES_SCHEMA), "url"
    )
    assert_rows(
        cleaned_df.select("text"), [("\n".join([f"own {n}"] * 3),) for n in range(3)]
    )
