"""Tests for source mixing against reference SQL and hand-computed cases."""

import re
from collections import Counter

import pytest

from tests.compare import assert_results_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_documents,
    get_physical_plan,
    random_text,
    split,
    run_expected_corpus_sql,
    with_conflicting_columns,
)
from tickerloom.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tickerloom.llm.queries import source_mix

SOURCES = ["hot"] * 12 + ["B", "a", "é", "😀", "～", "", None]
SKEWED_DOCS = [
    (n, random_text(n, 1 + n * 7 % 90), SOURCES[n % len(SOURCES)]) for n in range(400)
]


def test_job_matches_reference_sql_without_python_udfs_or_cross_joins(spark, small_dir):
    mix = source_mix(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(mix)
    )
    assert_results_equal(mix, run_expected_corpus_sql(small_dir, "source_mix"))


def test_job_matches_reference_sql_with_capped_null_and_empty_sources(spark, tmp_path):
    edge_cases = [(1000 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    size_outliers = [(2000, None, "blank"), (2001, random_text(0, 30_000), "hot")]
    data_dir = write_documents(tmp_path, SKEWED_DOCS + edge_cases + size_outliers)
    assert_results_equal(
        source_mix(spark, data_dir), run_expected_corpus_sql(data_dir, "source_mix")
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    word_counts = {"a": 10, "b": 100, "c": 890, "unwanted": 200}
    docs = documents(
        spark,
        [
            (1, random_text(0, n_words), source)
            for source, n_words in word_counts.items()
        ],
    )
    plan = plan_mix(docs, named_weights({"a": 6, "b": 2, "c": 2}))
    assert rows(plan.select("source", "target", "taken")) == [
        ("a", 30, 30),
        ("b", 300, 300),
        ("c", 870, 870),
        ("unwanted", 0, 0),
    ]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, SKEWED_DOCS)
    weights = round_robin_weights([1])
    baseline = rows(plan_mix(docs, weights, share=0.3))
    assert baseline == rows(
        plan_mix(docs.repartition(5), weights, share=0.3, range_digits=1)
    )
    assert baseline != rows(plan_mix(docs, weights, share=0.3, seed=1))


def test_mix_word_counts_match_plan(spark):
    edge_cases = [(None, " a\n\tb  c ", None), (None, None, "a"), (0, "x y", "a")]
    records = SKEWED_DOCS + SKEWED_DOCS[:40] + edge_cases
    docs = with_conflicting_columns(documents(spark, records))
    weights = round_robin_weights([5, 2, 1])
    plan = plan_mix(docs, weights)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan.collect():
        planned_counts[row.doc_id, row.source] += row.taken
    original_texts = {text for _, text, _ in records}
    truncated_counts = Counter()
    for row in mix_sources(docs, weights).collect():
        actual_counts[row.doc_id, row.source] += len(split(row.text))
        truncated_counts[row.source] += row.text not in original_texts
        assert row.taken == "mine" and any(
            (text or "").startswith(row.text) for text in original_texts
        )
    assert actual_counts == planned_counts and max(truncated_counts.values()) == 1
    for _, target, taken in plan.groupBy("source", "target").sum("taken").collect():
        assert taken == pytest.approx(target, abs=0.5)


def test_input_without_words_produces_empty_mix(spark):
    weights = round_robin_weights([1])
    assert plan_mix(documents(spark, []), weights).collect() == []
    assert rows(plan_mix(documents(spark, [(1, None)]), weights)) == [
        (1, 0, 0, 0.0, 0, "web")
    ]
    assert mix_sources(documents(spark, [(1, " ")]), weights).collect() == []
