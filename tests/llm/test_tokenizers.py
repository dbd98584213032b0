"""Tests for token counts against the tokenizer libraries and N-best encoding against a reference search."""

from dataclasses import replace
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tickerloom.llm.lattice import PieceModel
from tickerloom.llm.pieces import (
    pretokenize,
    decode_pieces,
    encode_pieces,
    get_segmentation_ids,
)
from tickerloom.llm.queries import (
    PIECE_MODEL,
    document_segmentations,
    document_token_counts,
    read_corpus_table,
)
from tickerloom.llm.token_counts import TokenCounter, count_tokens
from tickerloom.llm.vocabulary import read_vocabulary

TOKENIZERS = [PIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    " ",
    " ",
    " ",
    "the",
    "É",
    "7",
    "'s",
    "\n",
    "▁",
    "漢",
    "́",
    ".",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def best_scores(processor, text, n_best):
    """Return the top `n_best` segmentation scores of a text, keeping that many at each position."""
    normalized_text = "▁" + text.replace(" ", "▁")
    top_scores = [[0.0]]
    for end in range(1, len(normalized_text) + 1):
        piece_ids = [
            processor.piece_to_id(normalized_text[start:end]) for start in range(end)
        ]
        scores = [
            score + processor.get_score(piece_id)
            for start, piece_id in enumerate(piece_ids)
            if piece_id != processor.unk_id() or start == end - 1
            for score in top_scores[start]
        ]
        top_scores.append(sorted(scores, reverse=True)[:n_best])
    return top_scores[-1]


@pytest.mark.parametrize("path", TOKENIZERS)
def test_chunking_at_every_safe_boundary_preserves_token_counts(processor, path):
    counter = TokenCounter.load(path)
    hf_tokenizer = (
        None if path == PIECE_MODEL else Tokenizer.from_buffer(read_vocabulary(path))
    )

    def encode(text):
        return (
            hf_tokenizer.encode(text, add_special_tokens=False)
            if hf_tokenizer
            else processor.encode(text)
        )

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_counts_match(texts):
        counts = counter.count(pa.array(texts), chunk_chars=1).to_pylist()
        assert counts == [len(encode(text)) for text in texts]

    assert_counts_match()


def test_counts_match_library_on_edge_case_and_long_texts(spark, processor):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 400_000), "a" * 50_000]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, [(None, t) for t in texts])),
        PIECE_MODEL,
    )
    assert sorted(rows(counts_df.select("n_bytes", "n_tokens"))) == sorted(
        (len((text or "").encode()), len(processor.encode(text or "")))
        for text in texts
    )


def test_token_count_job_matches_library_without_shuffle(spark, tiny_dir, processor):
    docs_df = read_corpus_table(spark, tiny_dir, "documents")
    expected = {}
    for row in docs_df.collect():
        n_tokens = len(processor.encode(row.text))
        expected[row.doc_id] = (len(row.text.encode()), n_tokens, n_tokens > 4096)
    result_df = document_token_counts(spark, tiny_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert {row[0]: row[1:] for row in rows(result_df)} == expected


@pytest.mark.parametrize("n_best", [1, 2, 4, 25])
def test_n_best_segmentations_are_distinct_lossless_and_highest_scoring(
    spark, processor, n_best
):
    texts = [random_text(seed, seed) for seed in range(1, 35, 3)]
    texts += ["a", "the the the the", "x" + " " * 45]
    texts += [
        "漢字。かな、текст!",
        'f("a1b22");\r\n',
        "it's--done...?",
        "e\u0301té,x=1.5",
    ]
    texts += ["".join(parts) for parts in product(["an", " ", "\n", "😀𐍈"], repeat=3)]
    encoded_df = encode_pieces(documents(spark, enumerate(texts)), PIECE_MODEL, n_best)
    rank_columns = [
        get_segmentation_ids(rank).alias(f"rank_{rank}") for rank in range(n_best + 1)
    ]
    result_rows = encoded_df.select(
        "text", "score", "alternatives", *rank_columns
    ).collect()
    for text, best_score, alternatives, *paths in result_rows:
        scores, paths = [
            best_score,
            *(alternative.score for alternative in alternatives),
        ], list(filter(None, paths))
        assert scores == best_scores(processor, text, n_best)
        assert scores == [sum(map(processor.get_score, path)) for path in paths]
        assert len(set(map(tuple, paths))) == len(paths) and set(
            processor.decode(paths)
        ) == {text}


def test_pretokenize_keeps_pieces_intact_and_splits_text_without_spaces(processor):
    model = PieceModel.load(PIECE_MODEL)
    special_ids = {
        processor.unk_id(),
        processor.bos_id(),
        processor.eos_id(),
        *model.byte_ids,
    }
    surfaces = [
        model.surfaces[n].as_py()
        for n in range(len(model.surfaces))
        if n not in special_ids
    ]
    pretokenized_surfaces, _ = pretokenize(
        pa.array(surfaces), replace(model, prefix=b"")
    )
    assert pretokenized_surfaces.to_pylist() == surfaces

    words, _ = pretokenize(pa.array(["漢字。\n" * 50_000]), model)
    assert {word.decode() for word in words.dictionary.to_pylist()} == set(" 漢字。\n")


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(0, 400_000),
        "ab" * 10_000,
        " " * 3000,
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, [(None, t) for t in texts])),
        PIECE_MODEL,
    )
    decoded_columns = [
        decode_pieces(get_segmentation_ids(rank), PIECE_MODEL) for rank in (0, 1)
    ]
    result_rows = encoded_df.select("text", "score", *decoded_columns).collect()
    assert len(result_rows) == len(texts)
    assert all(
        best == second_best == (text or "")
        for text, _, best, second_best in result_rows
    )
    assert all(score == 0 for text, score, *_ in result_rows if not text)


def test_decoding_matches_library_and_handles_invalid_ids(spark, processor):
    valid_ids = [
        processor.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    invalid_ids = [None, [processor.piece_to_id("<0xC3>")], [None], [-1], [10**6]]
    ids_df = create_df(
        spark, "number int, ids array<int>", enumerate(valid_ids + invalid_ids)
    )
    decoded = dict(ids_df.select("number", decode_pieces("ids", PIECE_MODEL)).collect())
    expected = [*processor.decode(valid_ids), "", "�", "⁇ ", "⁇ ", "⁇ "]
    assert decoded == dict(enumerate(expected))


def test_segmentation_job_round_trips_and_encodes_once(spark, tiny_dir):
    result_df = document_segmentations(spark, tiny_dir)
    assert get_physical_plan(result_df).count(
        "on_texts("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert rows(result_df.groupBy("round_trip").count()) == [(True, 200)]


def test_handles_empty_input_and_rejects_unknown_format(spark):
    assert count_tokens(documents(spark, []), PIECE_MODEL).collect() == []
    assert encode_pieces(documents(spark, []), PIECE_MODEL).collect() == []
    null_text_row = encode_pieces(documents(spark, [(1, None)]), PIECE_MODEL).first()
    assert (null_text_row.ids, null_text_row.score, null_text_row.alternatives) == (
        [],
        0,
        [],
    )
    with pytest.raises(ValueError, match="ends in"):
        TokenCounter.load("ranks.txt")
