"""Tests for quality rule results against SQL and for rule ordering. Low-quality texts are synthetic."""

import re

from pyspark.sql import functions as F

from tests.compare import assert_results_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_documents,
    get_physical_plan,
    random_text,
    run_expected_corpus_sql,
    with_conflicting_columns,
)
from tickerloom.llm.quality_rules import (
    RULES,
    STATISTIC_COLUMNS,
    Rule,
    RuleProfile,
    apply_rules,
    first_rejecting_rule,
    order_rules,
    with_text_statistics,
    profile_rules,
)
from tickerloom.llm.queries import quality_rule_verdicts, read_corpus_table

CLEAN_TEXT = random_text(0, 60)
REJECTED_TEXT_BY_RULE = {
    "too_few_words": random_text(1, 9),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nmore" * 5,
    "repeated_words": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "too_many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "too_few_letters": " ".join(str(1000 + n) for n in range(30)),
    "odd_word_length": " ".join(word * 6 for word in CLEAN_TEXT.split()),
}


def test_job_matches_sql_and_labels_without_python_udfs_or_shuffle(spark, tiny_dir):
    verdicts_df = quality_rule_verdicts(spark, tiny_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(verdicts_df))
    assert_results_equal(
        verdicts_df, run_expected_corpus_sql(tiny_dir, "quality_rule_verdicts")
    )
    labels_df = read_corpus_table(spark, tiny_dir, "labels")
    labeled_df = verdicts_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] >= 0.98


def test_job_matches_sql_on_edge_case_texts(spark, tmp_path):
    phrase = random_text(2, 5)
    borderline_texts = [
        f"{phrase} {random_text(3, n_filler_words)} {phrase}"
        for n_filler_words in (39, 40)
    ]
    long_texts = [f"{random_text(4, 30_000)} {random_text(4, 100)}", "same " * 20_000]
    texts = [
        CLEAN_TEXT,
        *REJECTED_TEXT_BY_RULE.values(),
        *EDGE_CASE_TEXTS,
        *borderline_texts,
        *long_texts,
    ]
    data_dir = write_documents(tmp_path, enumerate(texts))
    assert_results_equal(
        quality_rule_verdicts(spark, data_dir),
        run_expected_corpus_sql(data_dir, "quality_rule_verdicts"),
    )


def test_text_statistics_match_hand_computed_values(spark):
    texts = ["a b c d e f\n \n \na b c d e f\n<é> 😀", "x x x x x x", "x x x x x", None]
    stats_df = with_text_statistics(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert rows(stats_df.select("doc_id", *count_columns)) == [
        (0, 14, 16, 2, 1, 12),
        (1, 6, 6, 0, 0, 6),
        (2, 5, 5, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_each_rule_rejects_its_low_quality_example(spark):
    input_rows = [(1, text, name) for name, text in REJECTED_TEXT_BY_RULE.items()]
    input_rows += [
        (None, CLEAN_TEXT, None),
        (None, CLEAN_TEXT, None),
        (2, None, "too_few_words"),
    ]
    result_rows = apply_rules(
        with_conflicting_columns(documents(spark, input_rows))
    ).collect()
    assert len(result_rows) == len(input_rows)
    assert all(
        (row.rejected_by, row.kept) == (row.source, row.source is None)
        for row in result_rows
    )


def test_with_statistics_matches_computing_statistics_separately(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            enumerate([CLEAN_TEXT, *REJECTED_TEXT_BY_RULE.values(), *EDGE_CASE_TEXTS]),
        )
    )
    combined_df = apply_rules(docs_df, with_statistics=True)
    separate_df = with_text_statistics(apply_rules(docs_df))
    assert_results_equal(
        *(
            df.select("doc_id", "kept", *STATISTIC_COLUMNS)
            for df in (combined_df, separate_df)
        )
    )


def test_job_computes_phrase_hashes_once(spark, tiny_dir):
    stats_df = with_text_statistics(read_corpus_table(spark, tiny_dir, "documents"))
    verdicts_df = quality_rule_verdicts(spark, tiny_dir)
    assert (
        get_physical_plan(verdicts_df).count("xxhash64")
        == get_physical_plan(stats_df).count("xxhash64")
        > 0
    )


def test_rules_are_ordered_by_new_rejections_per_second():
    measurements = {
        "slow": (10, range(50)),
        "fast": (1, range(20)),
        "shadowed": (1.5, range(20)),
    }
    measurements |= {"rare": (1, [99]), "idle": (0.5, [])}
    ordered_rules = order_rules(
        [
            RuleProfile(Rule(name, F.isnull), seconds, frozenset(rejected))
            for name, (seconds, rejected) in measurements.items()
        ]
    )
    assert [rule.name for rule in ordered_rules] == [
        "fast",
        "slow",
        "rare",
        "idle",
        "shadowed",
    ]


def test_profiling_counts_rejections_on_bounded_sample(spark):
    rules = [
        Rule("all", lambda text, _: text == "a"),
        Rule("none", lambda text, _: text == "b"),
    ]
    profiles = profile_rules(
        documents(spark, [(n, "a") for n in range(200)]), rules, sample_rows=30
    )
    assert [len(profile.rejected) for profile in profiles] == [30, 0]
    assert all(profile.seconds > 0 for profile in profiles)


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda text, _: F.raise_error(text).isNull())
    verdicts_df = documents(spark, [(1, "short")]).select(
        first_rejecting_rule(F.col("text"), [RULES[0], raising_rule])
    )
    assert rows(verdicts_df) == [("too_few_words",)]


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_rules(documents(spark, [])).collect() == []
    assert apply_rules(documents(spark, []), with_statistics=True).collect() == []
    assert apply_rules(documents(spark, [(1, None)]), rules=[]).first().kept
