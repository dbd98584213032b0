"""Tests for paragraph and passage deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import accumulate, combinations, groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    replace_words,
    random_text,
    split,
    with_conflicting_columns,
)
from tickerloom.llm import line_runs, paragraphs
from tickerloom.llm.hashing import RollingHasher, hash_words
from tickerloom.llm.paragraphs import Banding
from tickerloom.llm.queries import deduplicated_passages, read_corpus_table
from tickerloom.llm.substring_dedup import remove_repeated_passages


def shingles(words):
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def is_near_duplicate(left, right):
    return not left.isdisjoint(right) and len(left & right) / len(left | right) >= 0.8


def wrap_lines(text, *line_lengths):
    words = text.split()
    offsets = list(accumulate(line_lengths, initial=0))
    return "\n".join(
        " ".join(words[start:stop]) for start, stop in zip(offsets, offsets[1:])
    )


def reference_line_runs(text):
    block_start = 0
    line_lengths = [len(split(line)) for line in (text or "").split("\n")]
    for is_short, block in groupby(line_lengths, lambda length: length < 50):
        offsets = list(accumulate(block, initial=block_start))
        block_start = offsets[-1]
        if is_short and offsets[-1] - offsets[0] >= 50:
            yield offsets[0], offsets[-1]
            for offset in offsets:
                yield from [(offset, stop) for stop in offsets if stop - offset >= 50][
                    :1
                ]
                yield from [
                    (start, offset) for start in offsets if offset - start >= 50
                ][-1:]


def reference_removals(texts):
    """Return the word positions to remove from each document. `texts` must be sorted by ID."""
    removals = {doc_id: set() for doc_id, _ in texts}
    first_doc_by_window = {}
    line_shingles = {}
    run_shingles = {}
    for doc_id, text in texts:
        words, line_start = split(text), 0
        for position in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[position : position + 50]), doc_id
                )
                < doc_id
            ):
                removals[doc_id].update(range(position, position + 50))
        for line in map(split, (text or "").split("\n")):
            if line:
                line_shingles[doc_id, line_start, line_start + len(line)] = shingles(
                    line
                )
            line_start += len(line)
        for start, stop in reference_line_runs(text):
            run_shingles[doc_id, start, stop] = shingles(words[start:stop])
    similar_pairs = (
        (left_span, right_span)
        for (left_span, left_shingles), (right_span, right_shingles) in combinations(
            line_shingles.items(), 2
        )
        if is_near_duplicate(left_shingles, right_shingles)
    )
    for (doc_id, start, stop), (source_id, *_) in components(
        line_shingles, similar_pairs
    ).items():
        if doc_id > source_id:
            removals[doc_id].update(range(start, stop))
    for ((source_id, *_), source_shingles), (
        (doc_id, start, stop),
        doc_shingles,
    ) in combinations(run_shingles.items(), 2):
        if doc_id > source_id and is_near_duplicate(doc_shingles, source_shingles):
            removals[doc_id].update(range(start, stop))
    for doc_id, positions in removals.items():
        windows = (range(position, position + 50) for position in positions)
        removals[doc_id] = set().union(*filter(positions.issuperset, windows))
    return removals


def assert_matches_brute_force(result_df, texts):
    removals = reference_removals(texts)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert any(removals.values()) and len(rows_by_id) == len(texts)
    for doc_id, text in texts:
        row, expected_removed = rows_by_id[doc_id], removals[doc_id]
        actual_removed = [
            position
            for start, length in row.removed
            for position in range(start, start + length)
        ]
        assert actual_removed == sorted(expected_removed)
        assert split(row.text) == [
            word
            for position, word in enumerate(split(text))
            if position not in expected_removed
        ]
        assert row.n_removed_words == len(expected_removed) and (
            expected_removed or row.text == text
        )


def test_tuned_banding_reaches_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.99, 64)
    assert (banding.bands, banding.rows) == (12, 5)
    originals = [random_text(seed, 94) for seed in range(1500)]
    hashes, offsets = hash_words(
        pa.array(originals + [replace_words(text, 30, 60) for text in originals])
    )
    keys = banding.keys(RollingHasher(hashes), offsets[:-1], np.diff(offsets), 5)
    original_keys, edited_keys = keys.values.to_numpy().reshape(2, -1, banding.bands)
    assert (original_keys == edited_keys).any(axis=1).mean() >= 0.98
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 8)


@pytest.mark.usefixtures("many_partitions")
def test_injected_passages_and_paragraph_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK_ROWS", 8)
    rng = random.Random(0)
    passage = random_text(0, 120).split()
    template = random_text(1, 150)
    texts = []
    for seed in range(10, 70):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.choice([49, 50, 51, 60])]
        body = "".join(word + rng.choice("    \n\t") for word in excerpt)
        texts.append(
            f"{random_text(seed, rng.randrange(80))} {body}{random_text(-seed - 500, 30)}"
        )
    for seed in range(80):
        edit_positions = rng.sample(range(150), rng.choice([0, 1, 2, 3, 5]))
        texts.append(
            f"{random_text(seed + 100, 9)}\n{replace_words(template, *edit_positions, word=f'w{seed}')}"
        )
    outlier = replace_words(template, 10, 40, 70, 100, 130, word="outlier")
    long_text = random_text(2, 40_000)
    texts += [
        outlier,
        replace_words(outlier, 25, 72, 120),
        long_text,
        replace_words(long_text, 7),
        *EDGE_CASE_TEXTS,
    ]
    input_rows = list(enumerate(texts))
    result_df = remove_repeated_passages(
        documents(spark, input_rows), recall=0.999999, max_hashes=128
    )
    assert_matches_brute_force(result_df, input_rows)


def test_cluster_sharing_one_passage_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        paragraphs, "_similar_pairs", lambda *_, **__: pytest.fail("compared")
    )
    texts = [
        (n, f"{random_text(0, 80)} {' '.join([f'own{n}'] * (n % 4))}")
        for n in range(200)
    ]
    texts += [
        (n, f"{random_text(0, 80)} own{n} {random_text(n, n % 60)}")
        for n in range(200, 400)
    ]
    assert_matches_brute_force(remove_repeated_passages(documents(spark, texts)), texts)


def test_near_duplicates_made_of_short_lines_are_fully_removed(spark):
    # Synthetic texts, edited so that no 50-word window matches the original exactly.
    cases = [([10] * 9, [45]), ([25, 48, 2, 21], [35, 60]), ([1] * 70, [35])]
    texts = []
    for seed, (line_lengths, edit_positions) in enumerate(cases):
        text = random_text(seed, sum(line_lengths))
        texts += [
            wrap_lines(text, *line_lengths),
            wrap_lines(replace_words(text, *edit_positions), *line_lengths),
        ]
    result_df = remove_repeated_passages(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.text for row in result_df.collect()] == [
        texts[0],
        "",
        texts[2],
        "",
        texts[4],
        "",
    ]


def test_minimum_length_applies_to_merged_span_of_adjacent_duplicates(spark):
    long_line = random_text(0, 30)
    medium_line = random_text(1, 18)
    short_line = random_text(2, 2)
    unique_line = random_text(3, 60)
    texts = [
        f"{short_line}\n{random_text(4, 60)}\n{medium_line}\n{random_text(5, 60)}\n{long_line}",
        f"{unique_line}\n{replace_words(long_line, 29)}\n\n{medium_line}\n{short_line}",
        f"{long_line}\n{medium_line}\n{random_text(6, 60)}\n{short_line}",
    ]
    result_df = remove_repeated_passages(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.text for row in result_df.collect()] == [
        texts[0],
        unique_line,
        texts[2],
    ]


def test_overlapping_line_runs_match_brute_force_without_transitive_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(line_runs, "BLOCK_ROWS", 8)
    rng = random.Random(0)
    base_text = random_text(0, 300)
    template = random_text(1, 160)
    texts = [
        wrap_lines(base_text, *[3] * 20),
        wrap_lines(base_text, *[3] * 100),
        wrap_lines(base_text, *[4] * 75),
    ]
    for _ in range(50):
        edit_positions = rng.sample(range(0, 160, 7), rng.choice([2, 3, 5]))
        texts.append(
            wrap_lines(
                replace_words(template, *edit_positions),
                *rng.choices([8, 10, 20], k=12),
            )
        )
    input_rows = list(enumerate(texts))
    result_df = remove_repeated_passages(
        documents(spark, input_rows), recall=0.999999, max_hashes=128
    )
    assert_matches_brute_force(result_df, input_rows)
    assert 60 <= result_df.filter("doc_id = 1").first().n_removed_words < 70


def test_job_matches_brute_force(spark, tiny_dir):
    texts = sorted(
        rows(read_corpus_table(spark, tiny_dir, "documents").select("doc_id", "text"))
    )
    assert_matches_brute_force(deduplicated_passages(spark, tiny_dir), texts)


def test_removal_handles_surrounding_whitespace_and_edge_case_rows(spark):
    passage = random_text(0, 60)
    unique_text = random_text(1, 60)
    cases = [
        ((1, passage), passage),
        ((1, passage), passage),
        ((1, f"same id\n{passage}"), f"same id\n{passage}"),
        ((2, f" {passage}\n"), ""),
        ((3, f"  before\n{passage}\nafter  this "), "  before\nafter  this "),
        ((4, f"{random_text(2, 40)} {passage} then"), f"{random_text(2, 40)} then"),
        ((5, f"{unique_text}\n{unique_text}"), f"{unique_text}\n{unique_text}"),
        ((None, f"{passage}\nno id"), "no id"),
        ((None, None), None),
    ]
    docs_df = with_conflicting_columns(documents(spark, [row for row, _ in cases]))
    result_df = remove_repeated_passages(docs_df)
    expected = [(doc_id, text, "mine") for (doc_id, _), text in cases]
    assert Counter(rows(result_df.select("doc_id", "text", "key"))) == Counter(expected)
    assert set(result_df.columns) == {*docs_df.columns, "n_removed_words", "emptied"}
    assert rows(result_df.filter("emptied").select("doc_id")) == [(2,)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
