"""SentencePiece n-best encoding and decoding."""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    BATCH_BYTES,
    split_by_size,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    segment_sums,
    to_struct_array,
    with_struct_fields,
)
from tickerloom.llm.lattice import Lattice, PieceModel

ENCODING_SCHEMA = (
    "ids array<int>, score double, alternatives "
    "array<struct<score double, edits array<struct<start int, size int, ids array<int>>>>>"
)
EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "size": pa.int32(), "ids": pa.list_(pa.int32())}
)
ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
)


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add the ``n_best`` segmentations of each full text, ranked by total piece score.

    The best segmentation is stored in ``ids`` and ``score``. The others differ in only a few words,
    so ``alternatives`` stores each as a ``score`` and a list of ``edits``; use
    ``get_segmentation_ids`` to reconstruct them. Short texts may have fewer segmentations. Null or
    empty text has no ids, a score of zero and no alternatives. Ties are broken deterministically.

    Text is not normalized and out-of-vocabulary characters use byte fallback, so every segmentation
    decodes to exactly the original text. For BPE models the scores are negated merge ranks, and the
    best path may differ from the result of greedy merging.

    Rows are encoded independently, so duplicate rows and null ids need no special handling. Empty
    input produces empty output. Other columns pass through, unless an output column of the same
    name overwrites them.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be 1 or more, not {n_best}")
    encode = partial(_encode, model=PieceModel.load(model_path), n_best=n_best)
    return with_struct_fields(
        docs, map_texts("text", encode, ENCODING_SCHEMA), ENCODING_SCHEMA
    )


def get_segmentation_ids(rank: int) -> Column:
    """Return the ids of the ``encode_pieces`` segmentation at ``rank`` (0 is best), or null if absent."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["size"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    if rank == 0:
        return F.col("ids")
    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["edits"]), F.col("ids"), apply_edit
    )


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids produce no text, null or out-of-range ids map to the unknown piece, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    model = PieceModel.load(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            token_counts = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk in split_by_size(token_counts, BATCH_BYTES // 4):
                yield _decode(
                    batch[chunk].flatten(), sizes_to_offsets(token_counts[chunk]), model
                )

    return decode(ids)


def pretokenize(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries shared by all paths, so each distinct word needs only one lattice.

    A boundary is any position that no piece can span. In most vocabularies, boundaries occur before
    spaces and around digits, line breaks, punctuation and ideographs, so scripts without spaces
    are also split into short words.
    """
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    prefixed = pa.array(
        [text and model.prefix + text for text in text_bytes], pa.large_binary()
    )
    data, text_offsets = _get_bytes_and_offsets(prefixed)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = model.separates.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)


def _encode(texts: pa.Array, model: PieceModel, n_best: int) -> pa.Array:
    words, word_offsets = pretokenize(texts, model)
    lattice = Lattice(model, *_get_bytes_and_offsets(words.dictionary))
    word_codes = words.indices.to_numpy()
    best_ids = lattice.best_paths().take(word_codes)
    id_offsets = best_ids.offsets.to_numpy()
    scores = segment_sums(lattice.best_scores[word_codes], word_offsets)
    alternatives = [
        list(
            _find_next_best_paths(
                lattice,
                word_codes[start:stop],
                id_offsets[start:stop],
                score,
                n_best - 1,
            )
        )
        for score, (start, stop) in zip(scores, pairwise(word_offsets), strict=True)
    ]
    return to_struct_array(
        ids=to_list_array(id_offsets[word_offsets], best_ids.values),
        score=scores,
        alternatives=pa.array(alternatives, ALTERNATIVES_TYPE),
    )


def _find_next_best_paths(
    lattice: Lattice,
    word_codes: np.ndarray,
    id_starts: np.ndarray,
    best_score: float,
    n_alternatives: int,
) -> Iterator[dict]:
    """Yield the next-best paths of a single text as edits to its best path.

    Only the ``n_alternatives`` words with the lowest regret (score gap to their second-best path)
    are searched. Changing each of these individually already gives enough paths, all scoring at
    least as well as any path that changes another word.
    """
    word_positions = np.sort(
        np.argsort(lattice.regrets[word_codes], kind="stable")[:n_alternatives]
    )
    if not len(word_positions):
        return
    starts = (id_starts[word_positions] - id_starts[0]).tolist()
    paths = lattice.search(word_codes[word_positions])
    _, best_path = next(paths)
    for score_gap, path in islice(paths, n_alternatives):
        aligned_words = zip(starts, best_path, path, strict=True)
        edits = [
            (start, len(old), new) for start, old, new in aligned_words if old != new
        ]
        yield {"score": best_score - score_gap, "edits": edits}


def _decode(ids: pa.Array, offsets: np.ndarray, model: PieceModel) -> pa.Array:
    valid_ids = ids.fill_null(model.unknown).to_numpy()
    valid_ids = np.where(
        (valid_ids >= 0) & (valid_ids < len(model.surfaces)), valid_ids, model.unknown
    )
    data, piece_offsets = _get_bytes_and_offsets(model.surfaces.take(valid_ids))
    text_bytes = (
        data[start:stop].tobytes() for start, stop in pairwise(piece_offsets[offsets])
    )
    texts = [
        text.removeprefix(model.prefix).decode(errors="replace") for text in text_bytes
    ]
    return pa.array(texts, pa.string())


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of an array, which must not be sliced."""
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
