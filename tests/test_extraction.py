"""End-to-end import and extraction tests on a synthetic N-Triples dump with hand-derived results."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from letterweave import cli
from letterweave.plans import audits, extraction, statements
from letterweave.sources import ntriples
from letterweave.sources.readers import DataFolder
from letterweave.sources.tables import read_table
from tests.builders import write_data_folder
from tests.compare import assert_rows

DUMP = r"""
# One archive with one letter, which two proxies of one actor wrote.
<arc> <skos#prefLabel> "Archive"@en .
<arc> <skos#prefLabel> "Arkiv"@sv-FI .   # not English
<rec> <rdf#type> <ns#MetadataRecord> .
<rec> <dct#source> <arc> .
<rec> <ns#sending_date> "7.3.1850" .
<let> <rdf#type> <ns#Letter> .
<let> <rdf#type> <ns#Letter> .
<let><dct#source><arc>.
<let> <ns#metadata> <rec> .
<let> <ns#fonds> "Box \"1\"\\n\t\u00e5\U0001F600\uD83D\uDE00" .
<let> <ns#was_authored_by> <x1> .
<let> <ns#was_authored_by> <x2> .
<let> <ns#was_addressed_to> <x2> .
<let> <ns#was_addressed_to> <y> .
<let> <ns#was_addressed_to> <unlinked> .
<let> <dct#language> <sv> .
<let> <dct#language> <fi> .
<x1> <ns#proxy_for> <anna> .
<x2> <ns#proxy_for> <anna> .
<y> <ns#proxy_for> <bo> .
<x1> <dct#source> <arc> .
<x1> <skos#prefLabel> "Berg, Anna" .
<x2> <skos#prefLabel> "Bergh, A." .
<x2> <ns#birthDate> _:span.
_:span <crm#P82a_begin_of_the_begin> "1801-02-03"^^<xsd#date> .
<anna> <rdf#type> <ns#ProvidedActor> .
<anna> <ns#out_degree> "2"^^<xsd#integer> .

<let> <ns#fonds> "no full stop"
<let> <ns#fonds> "half a pair \uD83D" .
"literal" <ns#fonds> <let> .
"""
NAMESPACES = {":": "ns#"} | {
    f"{name}:": f"{name}#" for name in "crm dct rdf skos xsd".split()
}
FONDS = 'Box "1"\\n\tå😀😀'
LETTERS = [
    ("let", "7.3.1850", "Archive", FONDS, None, "anna", recipient, None, None, "fi;sv")
    for recipient in ("anna", "bo")
]
ACTORS = [
    ("anna", "Berg, Anna", None, 1801, *[None] * 4, 2, *[None] * 4, "Archive", None)
]


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory) -> str:
    dump_dir = tmp_path_factory.mktemp("dump")
    (dump_dir / "graph.nt").write_bytes(DUMP.encode() + b'<a> <b> "\xff" .\n')
    namespace_args = [
        f"--namespace={prefix}={iri}" for prefix, iri in NAMESPACES.items()
    ]
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    cli.main(
        [
            "import-dump",
            f"{dump_dir}/graph.nt",
            *namespace_args,
            f"--output={dump_dir}/data",
        ]
    )
    spark.conf.set("spark.sql.session.timeZone", original_timezone)
    return f"{dump_dir}/data"


def test_import_abbreviates_iris_and_quarantines_malformed_lines(spark, imported):
    graph = DataFolder(spark, imported).graph()
    assert graph.count() == 26
    assert_rows(
        graph.filter("'_:span' IN (s, o) OR lang != 'en'"),
        [
            ("arc", "skos:prefLabel", "Arkiv", "literal", None, "sv-FI"),
            ("x2", ":birthDate", "_:span", "bnode", None, None),
            (
                "_:span",
                "crm:P82a_begin_of_the_begin",
                "1801-02-03",
                "literal",
                "xsd:date",
                None,
            ),
        ],
    )
    reasons = read_table(spark, f"{imported}/rejected").select("reason")
    assert_rows(reasons, [(ntriples.INVALID_STATEMENT,)] * 3 + [(ntriples.NOT_UTF8,)])


def test_jobs_run_on_imported_data(spark, imported):
    assert_rows(extraction.all_letters(spark, imported), LETTERS)
    walks = statements.follow_path(
        spark, imported, ":ProvidedActor", ["^:proxy_for"], None
    )
    assert_rows(walks, [("anna", "x1", 1), ("anna", "x2", 1)])


def test_audits_report_integrity_issues_conflicts_and_multi_valued_predicates(
    spark, imported
):
    issues = [("unresolved_proxy", "unlinked"), ("untyped_actor", "bo")]
    assert_rows(audits.graph_integrity_audit(spark, imported), issues)
    conflict = ("anna", "label", ["Berg, Anna", "Bergh, A."], 2)
    assert_rows(audits.conflicting_actor_facts(spark, imported), [conflict])
    multi_valued = audits.predicate_coverage(spark, imported).filter("multi_valued > 0")
    expected = [(":was_authored_by", 2), (":was_addressed_to", 3), ("dct:language", 2)]
    assert_rows(multi_valued.select("predicate", "max_values"), expected)


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (extraction.all_letters, {}, LETTERS),
        (extraction.letters_of_source, {"archive": "arc"}, LETTERS),
        (extraction.all_actors, {}, ACTORS),
    ],
)
def test_triples_are_scanned_once_and_rerun_leaves_one_snapshot(
    spark, imported, tmp_path, monkeypatch, configure, job, options, expected
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    rows = [row.asDict() for row in DataFolder(spark, imported).graph().collect()]
    data_dir = write_data_folder(tmp_path / "data", triples=rows)
    output_dir = str(tmp_path / "output")
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    for _ in range(2):
        assert_rows(job(spark, data_dir, output=output_dir, **options), expected)
    assert "".join(plans).count("/triples.parquet") == 1
    assert_rows(
        spark.read.option("recursiveFileLookup", True).parquet(output_dir), expected
    )
