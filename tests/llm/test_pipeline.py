"""Tests for the corpus pipeline, from raw documents to a tokenized training mix."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    write_documents,
    get_physical_plan,
    random_text,
    split,
    with_conflicting_columns,
)
from tickerloom.llm.frames import stored
from tickerloom.llm.queries import PIECE_MODEL, read_corpus_table
from tickerloom.llm.vocabulary import read_vocabulary
from tickerloom.session import default_settings

SHARED_PASSAGE = random_text(0, 60)
CLEAN_DOCS = [(n, random_text(n, 100), "abc"[n % 3]) for n in range(1, 13)]
CLEAN_DOCS += [(None, random_text(13, 100), None), (14, random_text(14, 20_000), "c")]
CLEAN_DOCS += [
    (15, f"{random_text(15, 70)} {SHARED_PASSAGE} {random_text(16, 70)}", "a")
]
SHARED_PASSAGE_DOCS = [
    (20, f"{random_text(17, 70)} {SHARED_PASSAGE} {random_text(18, 70)}", "b"),
    (21, SHARED_PASSAGE, "b"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (30, CLEAN_DOCS[1][1].replace("b", "B"), "a"),
    (None, CLEAN_DOCS[2][1], "a"),
]
LOW_QUALITY_DOCS = [
    (40 + n, text, "a") for n, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50])
]


def collect_row_counts(df):
    return Counter(
        tuple(row) for row in df.select("doc_id", "text", "source").collect()
    )


def test_each_stage_processes_previous_stage_output(spark):
    stage_dfs = [
        with_conflicting_columns(
            documents(
                spark,
                CLEAN_DOCS + SHARED_PASSAGE_DOCS + DUPLICATE_DOCS + LOW_QUALITY_DOCS,
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], "unused")))
    raw, filtered, deduped, trimmed, mixed, encoded = stage_dfs
    assert all(df.dtypes == raw.dtypes for df in stage_dfs[:-1])

    assert collect_row_counts(filtered) == Counter(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS + DUPLICATE_DOCS
    )
    assert collect_row_counts(deduped) == Counter(CLEAN_DOCS + SHARED_PASSAGE_DOCS)
    assert collect_row_counts(trimmed) == Counter(
        [*CLEAN_DOCS, (20, f"{random_text(17, 70)} {random_text(18, 70)}", "b")]
    )
    assert trimmed.union(mixed).filter("n_chars != length(text)").isEmpty()

    word_counts = Counter()
    for _, text, source in collect_row_counts(mixed).elements():
        word_counts[source] += len(split(text))
    assert word_counts == {
        "a": 3 * 600,
        "b": 3 * 540,
        None: 3 * 100,
        "c": 21_640 - 3 * 1240,
    }

    decode = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL)).decode
    decoded_counts = Counter(
        (row.doc_id, decode(row.ids), row.source) for row in encoded.collect()
    )
    assert decoded_counts == collect_row_counts(mixed)


@pytest.mark.parametrize(
    ("name", "wanted_ids"),
    [
        ("quality_rules", [1, 1, None]),
        ("simhash_near_dedup", [1, 2, None]),
        ("substring_dedup", [1, 1, 2, 3, None, None]),
        ("source_mixing", [1, 1, None]),
        ("sentencepiece_encoding", [1, 1, 2, 3, None, None]),
    ],
)
def test_each_stage_handles_nulls_blanks_and_duplicates(spark, name, wanted_ids):
    records = [
        (1, SHARED_PASSAGE),
        (1, SHARED_PASSAGE),
        (2, None),
        (3, ""),
        (None, random_text(1, 60)),
        (None, None),
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in records],
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_conflicting_columns(docs), "unused"
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(wanted_ids)


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [("simhash_near_dedup", 0), ("substring_dedup", 1), ("source_mixing", 0)],
)
def test_stage_output_plan_shuffles_text_once(spark, tiny_dir, name, python_steps):
    docs = read_corpus_table(spark, tiny_dir, "documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny_dir)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_above_scan = get_physical_plan(result).partition("FileScan")[0]
    assert (
        plan_above_scan.count("Exchange") == 1
        and plan_above_scan.count("Python") == python_steps
    )


@pytest.mark.parametrize("kept", [[], CLEAN_DOCS[:1]])
def test_pipeline_runs_end_to_end_from_data_dir(spark, tmp_path, kept):
    result = corpus_pipeline.run(spark, write_documents(tmp_path, kept * 2))
    assert [row.doc_id for row in result.collect()] == [doc_id for doc_id, *_ in kept]
