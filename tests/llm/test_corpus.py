"""Tests for the jobs and pipeline on a small synthetic corpus with known cases."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from packhouse import cli
from packhouse.llm import corpus, jobs
from packhouse.session import run_concurrently
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    abuse,
    make_documents_df,
    junk,
    prose,
)
from tests.support import bag, read_rows

CLEAN = range(300)
JUNK = range(300, 390)
ABUSE = range(390, 480)
COPIES = range(480, 500)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    texts = [prose(n, 60 + 3 * n) for n in CLEAN] + [
        *map(junk, JUNK),
        *map(abuse, ABUSE),
    ]
    texts += [texts[n % 7].replace("\n", " ") for n in COPIES]
    labelled_ids = [n for n in range(len(texts)) if n % 4]
    tables = {
        "documents": {
            "doc_id": range(len(texts)),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(n not in JUNK) for n in labelled_ids],
            "toxic": [int(n in ABUSE) for n in labelled_ids],
        },
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_packs_exactly_the_clean_deduplicated_documents(spark, corpus_dir):
    packed = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in packed} == set(CLEAN)
    min_sequences = sum(row.length for row in packed) / jobs.SEQUENCE_TOKENS
    assert len({row.sequence_id for row in packed}) < 1.05 * min_sequences


def test_every_stage_handles_edge_cases_and_empty_input(spark, corpus_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        prose("twice"),
        prose("twice"),
        prose("unnamed"),
    ]
    ids = [*range(len(texts) - 3), 70, 70, None]
    colliding_columns = dict.fromkeys(
        ["score", "predicted", "component_id", "length"], F.lit("x")
    )
    edge_case_df = make_documents_df(spark, texts, ids).withColumns(
        {"n_chars": F.expr("int(NULL)"), **colliding_columns}
    )
    runs = [
        (stage, docs_df)
        for docs_df in (edge_case_df, edge_case_df.limit(0))
        for _, stage in corpus_pipeline.STAGES
    ]
    results = run_concurrently(
        spark, lambda run: run[0](spark, run[1], corpus_dir).toArrow(), runs
    )
    input_rows = bag(edge_case_df)
    for filtered, expected_copies in zip(results, [2, 2, 1]):
        assert (
            filtered.column_names == edge_case_df.columns
            and bag(filtered) <= input_rows
        )
        assert [
            filtered["doc_id"].to_pylist().count(doc_id) for doc_id in (70, None)
        ] == [expected_copies, 1]
    assert set(results[3]["doc_id"].to_pylist()) == set(ids)
    assert [len(result) for result in results[4:]] == [0] * 4


@pytest.mark.parametrize(
    ("job", "label", "hold_out"),
    [
        (jobs.quality_scores, "quality", corpus.QUALITY_HOLD_OUT),
        (jobs.toxicity_scores, "toxic", corpus.TOXICITY_HOLD_OUT),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, corpus_dir, tmp_path, job, label, hold_out
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % hold_out.folds == hold_out.fold

    labels = read_rows(corpus_dir, "labels")
    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    baseline_rows, flipped_rows = run_concurrently(
        spark,
        lambda folder: sorted(job(spark, folder).collect()),
        [corpus_dir, str(tmp_path)],
    )
    assert baseline_rows == flipped_rows
    assert all(row.held_out == is_held_out(row.doc_id) for row in baseline_rows)
    assert all(baseline_rows[row["doc_id"]].predicted == row[label] for row in labels)


def test_jobs_run_from_the_command_line(
    spark, corpus_dir, tmp_path, monkeypatch, piece_library
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = ["--context-tokens", "500", "--save-to", f"{tmp_path}/counts.parquet"]
    cli.main(["document_token_counts", corpus_dir, *options], cli.discover_jobs(jobs))
    expected = [
        (row["doc_id"], len(row["text"].encode()), token_count, token_count > 500)
        for row in read_rows(corpus_dir, "documents")
        for token_count in [len(piece_library.encode(row["text"]))]
    ]
    assert bag(read_rows(tmp_path, "counts")) == bag(expected)
