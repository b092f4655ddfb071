"""Jobs that process saved responses from the graph's query endpoint.

The load jobs write their result table alongside a ``rejected`` table of invalid responses. Both
are saved under ``output``, which defaults to a new work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letterweave import imports
from letterweave.operators import responses
from letterweave.sources.folders import new_work_folder
from letterweave.sources.readers import DataFolder
from letterweave.sources.scratch import cached
from letterweave.sources.tables import save_tables

LIFE_SPAN_VARIABLES = (
    "person string, born date, died date, latitude double, roles array<string>"
)


def load_bindings(
    spark: SparkSession,
    data_dir: str,
    request: str = "life_spans",
    variables: str = LIFE_SPAN_VARIABLES,
) -> DataFrame:
    """Parse the responses to ``request`` into a table with one typed column per variable."""
    response_docs = (
        DataFolder(spark, data_dir).responses().filter(F.col("request") == request)
    )
    bindings = responses.filter_valid_bindings(
        responses.load_bindings(response_docs.select("doc_id", "body"))
    )
    return responses.bindings_to_columns(bindings, StructType.fromDDL(variables))


def decode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every value in the responses according to its datatype."""
    return responses.decode_terms(DataFolder(spark, data_dir).responses())


def malformed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List response values that decode to null because they are invalid for their datatype."""
    return responses.malformed_terms(DataFolder(spark, data_dir).responses())


def load_letter_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the archives' letter responses into one all-string table, saved as ``letters``."""
    with cached(responses.letter_rows(DataFolder(spark, data_dir).responses())) as rows:
        tables = {
            "letters": responses.filter_valid_bindings(rows),
            "rejected": responses.rejected(rows),
        }
        return save_tables(tables, output or new_work_folder(spark, "letters"))[
            "letters"
        ]


def load_actor_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the responses to the two actor requests into a node table, saved as ``actors``."""
    with cached(responses.actor_rows(DataFolder(spark, data_dir).responses())) as rows:
        tables = {
            "actors": responses.join_actor_rows(rows),
            "rejected": responses.rejected(rows),
        }
        return save_tables(tables, output or new_work_folder(spark, "actors"))["actors"]


def responses_to_source_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build, save and clean snapshots from the responses, then summarize them by archive."""
    data = DataFolder(spark, data_dir)
    output_dir = output or new_work_folder(spark, "snapshots")
    return imports.summarize_responses(data.responses(), data.labels(), output_dir)
