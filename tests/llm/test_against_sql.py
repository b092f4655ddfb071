"""Check corpus jobs against their reference SQL on typical, edge-case and empty data."""

import pytest

from letterweave.llm import jobs, jobs_sql
from letterweave.llm.__main__ import main
from letterweave.sources.tables import read_table
from tests.compare import assert_matches_sql, sql_of


@pytest.mark.parametrize("job", list(filter(sql_of, jobs.JOBS)))
def test_job_matches_reference_sql(spark, corpus, job):
    assert_matches_sql(job(spark, corpus), sql_of(job), corpus)


def test_license_scan_finds_all_base_phrase_occurrences(spark, corpus):
    base_df = jobs.license_scan(spark, corpus).drop("labels", "score")
    assert_matches_sql(base_df, jobs_sql.BASE_LICENSE_PLACES, corpus)


def test_cli_writes_job_output(spark, configure, small_data, tmp_path):
    configure("spark.sql.session.timeZone", "UTC")
    main(["exact_dedup", small_data, "--output", str(tmp_path)])
    assert_matches_sql(
        read_table(spark, str(tmp_path)), jobs_sql.EXACT_DEDUP, small_data
    )
