from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from stridemill.llm.steps import CheckpointManager
from stridemill.llm.tables import TABLE_SCHEMAS
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import read_pandas_table, with_conflicting_columns


def run_pipeline_stages(spark, docs, data_dir):
    """Run all stages and return their materialized outputs, keyed by stage name."""
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = CheckpointManager().result(stage(spark, docs, data_dir))
        outputs[name] = docs.toPandas()
    return outputs


@pytest.fixture(scope="module")
def clean_texts(data_dir):
    docs = read_pandas_table(data_dir, "documents").merge(
        read_pandas_table(data_dir, "labels")
    )
    return [
        " ".join(text.split())
        for text in docs.query("quality == 1 and n_chars > 2000").text
    ]


def test_each_stage_applies_its_transformation(spark, data_dir, clean_texts):
    # Derive from the sample texts: a low-quality document, a duplicate line and a near-duplicate
    # with different line breaks.
    texts = dict(enumerate(clean_texts[:12]))
    texts[20] = texts[0].upper().replace(" ", "!! ")
    texts[21] = f"{clean_texts[12]}\n{texts[1]} and so on"
    texts[22] = texts[2].replace(" the ", "\nthe ", texts[2].count(" the ") // 2)
    texts |= {23: None, 24: "", None: clean_texts[13]}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    docs = create_local_dataframe(
        spark, [*rows, rows[3]], TABLE_SCHEMAS["documents"]
    ).coalesce(2)
    docs = with_conflicting_columns(
        docs, "score", "row", "document", "size", "piece_ids"
    )
    *intermediate_outputs, encoded = run_pipeline_stages(spark, docs, data_dir).values()
    accepted, cleaned, deduplicated, mixed = intermediate_outputs

    assert all(list(output.columns) == docs.columns for output in intermediate_outputs)
    assert set(accepted.doc_id.dropna()) - {23, 24} == {*range(12), 21, 22}
    assert len(cleaned) == len(accepted)
    (cleaned_doc,) = cleaned[cleaned.doc_id == 21].itertuples()
    assert (cleaned_doc.text, cleaned_doc.n_chars) == (
        clean_texts[12],
        len(clean_texts[12]),
    )
    assert sorted(deduplicated.text[deduplicated.n_chars > 0]) == sorted(
        clean_texts[:14]
    )

    word_counts = (
        mixed.text.str.split().str.len().groupby(mixed.source.fillna("null")).sum()
    )
    assert list(word_counts / word_counts.sum()) == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.1
    )
    assert sorted(encoded.doc_id.fillna(-1)) == sorted(mixed.doc_id.fillna(-1))
    assert encoded.round_trips.all()


def test_all_stages_handle_empty_input(spark, tiny_dir):
    outputs = run_pipeline_stages(
        spark, create_local_dataframe(spark, [], TABLE_SCHEMAS["documents"]), tiny_dir
    )
    assert [len(output) for output in outputs.values()] == [0] * 5


def test_pipeline_mixes_and_tokenizes_sample_documents(spark, tiny_dir):
    encoded = corpus_pipeline.run(spark, tiny_dir).toPandas()
    docs = read_pandas_table(tiny_dir, "documents")
    assert encoded.round_trips.all() and encoded.doc_id.value_counts().max() in (2, 3)
    assert set(encoded.doc_id) < set(docs.doc_id) and len(encoded) > len(docs) / 2


def test_stale_checkpoints_are_deleted_before_each_stage(spark, tiny_dir, monkeypatch):
    input_paths, exists_by_stage = [], []

    def passthrough_stage(spark, docs, sf_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([path.exists() for path in input_paths])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("passed_on", passthrough_stage)] * 4
    )
    result = corpus_pipeline.run(spark, tiny_dir)
    assert result.count() == spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert exists_by_stage == [
        [True],
        [True, True],
        [True, False, True],
        [True, False, False, True],
    ]
