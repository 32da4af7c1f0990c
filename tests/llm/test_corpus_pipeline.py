"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from payrel.llm import curriculum
from payrel.llm.queries import WORD_TOKENIZER, read
from payrel.llm.vocabulary import resolve_tokenizer_path
from payrel.workspace import literal_rows, stage_to_parquet
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import rows, settings


def write_corpus(spark, folder, records, labels) -> str:
    make_documents(spark, records).write.parquet(f"{folder}/documents.parquet")
    literal_rows(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_removes_toxic_and_duplicate_documents_then_mixes_and_encodes(spark, tmp_path):
    clean = [(100 + i, generate_prose(60, 100 + i), "abc"[i % 3]) for i in range(150)]
    # Synthetic toxic documents.
    toxic = [
        (i, f"{generate_prose(30, i)} blockhead {generate_prose(30, i + 100)}", "a")
        for i in range(300, 340)
    ]
    duplicates = [(400 + i, clean[i][1].upper(), "b") for i in range(10)]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id, _, _ in clean + toxic]
    folder = write_corpus(
        spark, tmp_path, edge_case_rows()[:-1] + clean + toxic + duplicates, labels
    )

    results = [read(spark, folder)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stage_to_parquet(stage(spark, results[-1], folder)))
    assert all(df.columns == results[0].columns for df in results[:-1])
    stage_rows = (Counter(rows(df.select("doc_id", "text"))) for df in results[:4])
    raw, non_toxic, deduplicated, mixed = stage_rows
    assert raw - non_toxic == Counter(row[:2] for row in toxic)
    assert {doc_id for doc_id, _ in deduplicated if (doc_id or 0) >= 100} == set(
        range(100, 250)
    )
    assert set(deduplicated.values()) == {1}
    assert mixed.keys() < deduplicated.keys() and 1 < max(mixed.values()) <= 3

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert Counter((row.doc_id, *row.ids) for row in results[-1].collect()) == Counter(
        (doc_id, *tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed.elements()
    )


def test_encode_preserves_training_order_across_files(spark, tmp_path):
    docs_df = make_documents(
        spark, [(i, generate_prose(5 + i % 40, i), "abc"[i % 3]) for i in range(120)]
    )
    order_df = curriculum.build_training_order(
        docs_df, curriculum.assign_round_robin_schedules(docs_df)
    )
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with settings(spark, small_files_conf):
        mixed_df = stage_to_parquet(
            corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
        )
    assert len(mixed_df.inputFiles()) > 8
    encoded_df = corpus_pipeline.encode(spark, mixed_df, str(tmp_path))
    expected = [(i, row.row.doc_id) for i, row in enumerate(order_df.collect())]
    assert sorted(rows(encoded_df.select("position", "doc_id"))) == expected


def test_encode_assigns_positions_in_row_order_for_unstaged_input(spark, tmp_path):
    docs_df = make_documents(
        spark, [(i, generate_prose(5, i), "a") for i in (3, 1, 2)]
    ).distinct()
    encoded_df = corpus_pipeline.encode(spark, docs_df.orderBy("doc_id"), str(tmp_path))
    assert sorted(rows(encoded_df.select("position", "doc_id"))) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_long_document_is_not_truncated(spark, tmp_path):
    doc_id, text, _ = long_doc = edge_case_rows()[-1]
    (row,) = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [long_doc] * 2, [])
    ).collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    assert (row.doc_id, row.ids) == (
        doc_id,
        tokenizer.encode(text, add_special_tokens=False).ids,
    )


def test_sets_default_arrow_batch_limit_unless_configured(spark, tmp_path):
    docs_df = make_documents(
        spark, [(i, generate_prose(20, i), "a") for i in range(40)]
    )
    with settings(spark, {corpus_pipeline.ARROW_MAX_BATCH_BYTES_KEY: "1"}):
        custom_limit_rows = rows(corpus_pipeline.encode(spark, docs_df, str(tmp_path)))
        assert spark.conf.get(corpus_pipeline.ARROW_MAX_BATCH_BYTES_KEY) == "1"
        spark.conf.unset(corpus_pipeline.ARROW_MAX_BATCH_BYTES_KEY)
        default_limit_rows = rows(corpus_pipeline.encode(spark, docs_df, str(tmp_path)))
        assert spark.conf.get(corpus_pipeline.ARROW_MAX_BATCH_BYTES_KEY) == str(
            corpus_pipeline.ARROW_MAX_BATCH_BYTES
        )
    assert sorted(custom_limit_rows) == sorted(default_limit_rows)
