import hashlib
from collections import Counter

import corpus_pipeline
from letterweave.llm import jobs
from letterweave.sources.tables import write_parquet
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    # The text is synthetic; "grubx" is a placeholder for a toxic word.
    texts = {
        n: generate_text(n, 100) + " grubx grubx" * (n % 5 == 0) for n in range(200)
    }
    texts |= {
        201: texts[1] + " ",
        202: apply_random_edits(texts[2], 0, 1),
        203: None,
        204: "",
        None: "no id",
    }
    texts[206] = generate_text(206, 50_000)
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    folder = corpora.write_folder(tmp_path, documents=[*rows, rows[3]], labels=labels)

    input_df = docs = with_conflicting_columns(jobs.table(spark, folder, "documents"))
    stage_ids = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = write_parquet(stage(spark, docs, folder), str(tmp_path / name))
        stage_ids.append(Counter(row.doc_id for row in docs.collect()))

    assert stage_ids[0] - stage_ids[1] == Counter(range(0, 200, 5))
    assert stage_ids[1] - stage_ids[2] == Counter([1, 3, 204])
    assert stage_ids[2] - stage_ids[3] == Counter([202])
    assert (
        set(stage_ids[4]) <= set(stage_ids[3])
        and max(stage_ids[4].values()) == 3
        and stage_ids[5] == stage_ids[4]
    )
    for row in docs.collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
        )


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
