"""Test that each pipeline stage is applied to the output of the previous stage.

The insults here are synthetic test data.
"""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from marketbars.llm.queries import resolve_tokenizer_path
from tests.llm.corpora import make_near_duplicate, random_text, collect_row_counts

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "score": pa.string(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_tables(data_dir, documents, labels):
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ):
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = {doc_id: random_text(doc_id, 80) for doc_id in range(200)}
    toxic = {
        doc_id: f"{random_text(doc_id, 78)} stupid idiot" for doc_id in range(200, 240)
    }
    edge_cases = {
        300: clean[0],
        301: make_near_duplicate(clean[1], 0, 1),
        302: None,
        303: "",
        None: random_text("x", 80),
    }
    texts = clean | toxic | edge_cases | {304: random_text("long", 20_000)}
    rows = [(n, text, ["a", "b", "b", None][(n or 0) % 4]) for n, text in texts.items()]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(230)]
    data_dir = write_tables(tmp_path, [*rows, rows[5]], labels)

    stage_inputs = {}

    def spy_on_stage(name, stage):
        return name, lambda spark, docs_df, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), data_dir
        )

    stages = [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_rows = corpus_pipeline.run(spark, data_dir).collect()

    def count_input_ids(name):
        assert stage_inputs[name].columns == DOCUMENTS_SCHEMA.names
        return Counter(
            {
                row[0]: n
                for row, n in collect_row_counts(stage_inputs[name], "doc_id").items()
            }
        )

    non_toxic_ids = texts.keys() - toxic.keys()
    assert count_input_ids("exact_dedup") == Counter([*non_toxic_ids, 5])
    assert count_input_ids("jaccard_join") == Counter(non_toxic_ids - {0, 302})
    assert count_input_ids("source_mixing") == Counter(non_toxic_ids - {0, 302, 301})
    mixed_id_counts = count_input_ids("sentencepiece")
    assert (
        set(mixed_id_counts) < non_toxic_ids - {0, 302, 301}
        and max(mixed_id_counts.values()) == 3
    )
    assert Counter(row.doc_id for row in encoded_rows) == mixed_id_counts
    files = sorted(stage_inputs["sentencepiece"].inputFiles())
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert {row.position: row.doc_id for row in encoded_rows} == dict(
        enumerate(stored_ids)
    )
    reference = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path()
    )
    assert all(reference.decode(row.ids) == texts[row.doc_id] for row in encoded_rows)


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).isEmpty()
