"""Substring deduplication: remove long passages that already appear in an earlier document."""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    split_by_size,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    sanitize_utf8,
)
from tickerloom.llm.components import with_roots
from tickerloom.llm.frames import (
    left_join_attributes,
    join_with_skew,
    filter_shared_keys,
    stored,
    workspace,
)
from tickerloom.llm.hashing import RollingHasher, hash_words
from tickerloom.llm.line_runs import (
    find_line_runs,
    find_repeated_runs,
    find_run_collisions,
)
from tickerloom.llm.paragraphs import Banding, find_band_collisions, cluster_paragraphs
from tickerloom.llm.passages import (
    find_anchored_spans,
    find_repeated_windows,
    classify_spans,
)
from tickerloom.llm.words import WORD_PATTERN, split_words

# A span is a range of words in a document: a zero-based start (``first``) and a word count (``size``).
DOCUMENT_KEY_COLUMNS = ("rank", "digest")
SPAN_COLUMNS = (*DOCUMENT_KEY_COLUMNS, "first", "size")
UNIT_SCHEMA = "first int, size int, node long"
SIGNATURES_SCHEMA = (
    f"rank long, digest long, paragraphs array<struct<{UNIT_SCHEMA}, bands array<long>>>, "
    f"runs array<struct<{UNIT_SCHEMA}, bands array<long>>>, "
    f"stretches array<struct<{UNIT_SCHEMA}, anchor long>>"
)
MAX_RANK = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    max_hashes: int = 64,
) -> DataFrame:
    """Remove paragraphs and passages that duplicate those of a document with a lower ``doc_id``.

    A paragraph is a line of any length. Paragraphs are linked if their words are equal or the
    Jaccard similarity of their word shingles is at least ``threshold``. Each connected component
    counts as a duplicate in all but its first document. A run of short lines (see
    ``find_line_runs``) is a duplicate if it meets the same threshold against a run in an earlier
    document. LSH bands are tuned, within ``max_hashes``, to find a pair at the threshold with the
    given ``recall``. Exact matches of ``min_words`` or more are duplicates regardless of line
    boundaries. Adjacent or overlapping duplicates are merged, and removed if they span at least
    ``min_words``.

    Duplicates within a document are kept. Rows with the same id count as one document, and null ids
    sort last. Text with nothing to remove, including null, is returned unchanged; text with every
    word removed becomes empty. A removed span between remaining words is replaced by a line break if
    it spanned one, and otherwise by a space. Other columns pass through unless an output column has
    their name. Empty input gives empty output.

    Returns:
        The input rows with deduplicated ``text``, ``n_removed_words``, ``emptied`` (whether every
        word was removed) and ``removed`` (the ``first`` word and ``size`` of each removed span,
        relative to the original text).
    """
    if not 1 <= shingle_words <= min_words or min_words < 2:
        raise ValueError(
            "min_words must be 2 or more, and shingle_words from 1 to min_words"
        )
    banding = Banding.tuned(threshold, recall, max_hashes)
    texts = docs.select(
        _document_key().alias("key"), sanitize_utf8("text").alias("text")
    )
    spans = _find_spans_to_remove(
        texts.select("key.*", "text"), banding, min_words, shingle_words, threshold
    )

    removed = F.coalesce("removed", F.array().cast(spans.schema["removed"].dataType))
    has_removals = F.col("removed").isNotNull()
    span = F.get("removed", 0)
    cleaned = F.arrow_udf(_remove_spans_batch, "string")(
        sanitize_utf8(F.when(has_removals, F.col("text"))), removed
    )
    return left_join_attributes(docs, _document_key(), spans).withColumns(
        {
            "text": F.when(has_removals, cleaned).otherwise(F.col("text")),
            "removed": removed,
            "emptied": has_removals
            & (span["first"] == 0)
            & (span["size"] == F.size(split_words("text"))),
            "n_removed_words": F.aggregate(
                removed["size"], F.expr("0L"), lambda acc, x: acc + x
            ),
        }
    )


def _document_key() -> Column:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK))
    return F.struct(rank.alias("rank"), F.xxhash64("text").alias("digest"))


def _find_spans_to_remove(
    texts: DataFrame,
    banding: Banding,
    min_words: int,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    """Return the ``key`` and ``removed`` spans of each document that has words to remove.

    All signatures are computed in one scan. Words are re-read only for units whose keys collide.
    """
    signature_fn = partial(
        _compute_signatures,
        banding=banding,
        min_words=min_words,
        shingle_words=shingle_words,
    )
    with workspace(texts.sparkSession) as store:
        signatures = store(texts.mapInArrow(signature_fn, SIGNATURES_SCHEMA))
        paragraphs = signatures.select(*DOCUMENT_KEY_COLUMNS, F.inline("paragraphs"))
        distinct_paragraphs = store(
            _first_occurrences(paragraphs.filter("size(bands) > 0"))
        )
        paragraph_collisions = store(find_band_collisions(distinct_paragraphs))
        runs = store(
            _first_occurrences(
                signatures.select(*DOCUMENT_KEY_COLUMNS, F.inline("runs"))
            )
        )
        run_collisions = store(find_run_collisions(runs))
        anchored_spans = signatures.select(*DOCUMENT_KEY_COLUMNS, F.inline("stretches"))
        exact_spans, unverified_spans = classify_spans(anchored_spans, store)

        candidates = _select_candidates(
            distinct_paragraphs, paragraph_collisions, "paragraph"
        )
        candidates = candidates.union(_select_candidates(runs, run_collisions, "run"))
        units = unverified_spans.select(*SPAN_COLUMNS, "node", "anchor").unionByName(
            candidates, True
        )
        excerpts = store(_with_excerpts(units, texts))

        node_excerpts = excerpts.filter("kind = 'paragraph'").dropDuplicates(["node"])
        components = cluster_paragraphs(
            paragraph_collisions, node_excerpts, shingle_words, threshold, store
        )
        clustered = with_roots(paragraphs.select(*SPAN_COLUMNS, "node"), components)
        paragraph_spans = filter_shared_keys(clustered, ["root"], "rank").filter(
            "rank > lowest"
        )
        window_spans = find_repeated_windows(
            excerpts.filter("anchor IS NOT NULL"), min_words, store
        )
        node_excerpts = excerpts.filter("kind = 'run'").dropDuplicates(["node"])
        repeated_runs = find_repeated_runs(
            run_collisions, node_excerpts, shingle_words, threshold, store
        )
        run_spans = signatures.select(*DOCUMENT_KEY_COLUMNS, F.inline("runs")).join(
            repeated_runs, "node", "left_semi"
        )
        spans = (
            df.select(*SPAN_COLUMNS)
            for df in (paragraph_spans, run_spans, exact_spans, window_spans)
        )
        merged = stored(_merge_spans(reduce(DataFrame.union, spans), min_words))
        # Filter after materializing: predicate pushdown would re-sort a document's spans once per span.
        return merged.filter("size(removed) > 0")


def _first_occurrences(units: DataFrame) -> DataFrame:
    earliest = units.groupBy("node").agg(
        F.min(F.struct(*SPAN_COLUMNS, "bands")).alias("one")
    )
    return earliest.select("node", "one.*")


def _select_candidates(units: DataFrame, collisions: DataFrame, kind: str) -> DataFrame:
    candidates = units.join(collisions, "node", "left_semi")
    return candidates.select(*SPAN_COLUMNS, "node", F.lit(kind).alias("kind"))


def _compute_signatures(
    batches: Iterable[pa.RecordBatch],
    banding: Banding,
    min_words: int,
    shingle_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_size(pc.binary_length(batch["text"]).to_numpy()):
            rows = batch[chunk]
            lines = pc.split_pattern(rows["text"], "\n")
            hashes, line_offsets = hash_words(lines.values)
            hasher, offsets = (
                RollingHasher(hashes),
                line_offsets[lines.offsets.to_numpy()],
            )

            has_words = np.diff(line_offsets) > 0
            starts, sizes = (
                line_offsets[:-1][has_words],
                np.diff(line_offsets)[has_words],
            )
            # Lines shorter than a shingle get no LSH bands; their exact duplicates match on ``node``.
            has_bands = sizes >= shingle_words
            bands = banding.keys(
                hasher, starts[has_bands], sizes[has_bands], shingle_words
            )
            bands = to_list_array(
                sizes_to_offsets(has_bands * banding.bands), bands.values
            )
            paragraphs = _build_units(hasher, offsets, starts, sizes, bands=bands)
            starts, sizes = find_line_runs(line_offsets, offsets, min_words)
            # Hash runs in chunks: they overlap, so their total size can be many times that of the batch.
            run_chunks = list(split_by_size(sizes)) or [slice(0)]
            bands = [
                banding.keys(hasher, starts[idx], sizes[idx], shingle_words)
                for idx in run_chunks
            ]
            runs = _build_units(
                hasher, offsets, starts, sizes, bands=pa.concat_arrays(bands)
            )
            starts, sizes, anchors = find_anchored_spans(hasher, offsets, min_words)
            anchored_spans = _build_units(
                hasher, offsets, starts, sizes, anchor=anchors
            )
            keys = {name: rows[name] for name in DOCUMENT_KEY_COLUMNS}
            units = {
                "paragraphs": paragraphs,
                "runs": runs,
                "stretches": anchored_spans,
            }
            yield pa.record_batch(keys | units)


def _build_units(
    hasher: RollingHasher,
    offsets: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    **extra_fields: np.ndarray | pa.Array,
) -> pa.ListArray:
    """Group a batch's word spans into one list per text, with each span's content hash as ``node``."""
    unit_offsets = np.searchsorted(starts, offsets)
    local_starts = starts - np.repeat(offsets[:-1], np.diff(unit_offsets))
    nodes = hasher.runs(starts, sizes).view(np.int64)
    return to_list_array(
        unit_offsets,
        to_struct_array(
            first=local_starts.astype(np.int32),
            size=sizes.astype(np.int32),
            node=nodes,
            **extra_fields,
        ),
    )


def _with_excerpts(units: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each unit's words as ``excerpt``. Each text is tokenized once, however many units it has."""
    fields = [name for name in units.columns if name not in DOCUMENT_KEY_COLUMNS]
    units_by_doc = units.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct(*fields)).alias("units")
    )
    return (
        join_with_skew(texts, units_by_doc, DOCUMENT_KEY_COLUMNS)
        .withColumn("words", split_words("text"))
        .select(*DOCUMENT_KEY_COLUMNS, "words", F.inline("units"))
        .selectExpr(
            *units.columns, "concat_ws(' ', slice(words, first + 1, size)) AS excerpt"
        )
    )


def _merge_spans(spans: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent or overlapping spans, returning one row per document with its spans in order.

    Starts and ends are sorted independently; a new span begins where a start exceeds the previous end.
    Merged spans shorter than ``min_words`` are dropped.
    """
    return (
        spans.groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.expr("collect_set(struct(first, first + size AS stop)) AS spans"))
        .withColumns(
            {"starts": F.sort_array("spans.first"), "stops": F.sort_array("spans.stop")}
        )
        .selectExpr(
            "struct(rank, digest) AS key",
            """zip_with(
                   filter(starts, (start, n) -> n = 0 OR start > stops[n - 1]),
                   filter(stops, (stop, n) -> nvl(get(starts, n + 1) > stop, true)),
                   (start, stop) -> struct(start AS first, stop - start AS size)) AS removed""",
        )
        .withColumn(
            "removed", F.filter("removed", lambda span: span["size"] >= min_words)
        )
    )


def _remove_spans_batch(texts: pa.Array, gaps: pa.Array) -> pa.Array:
    return pa.array(
        map(_remove_spans, texts.to_pylist(), gaps.to_pylist()), pa.string()
    )


def _remove_spans(text: str, gaps: list[dict[str, int]]) -> str:
    """Remove the word spans in ``gaps`` from a text, collapsing the surrounding whitespace."""
    spaces_and_words = re.split(f"({WORD_PATTERN})", text)
    parts, cursor = [], 0
    for span in gaps:
        start = 2 * span["first"]
        stop = 2 * (span["first"] + span["size"]) + 1
        parts += spaces_and_words[cursor:start]
        if start > 0 and stop < len(spaces_and_words):
            parts.append(
                "\n" if "\n" in "".join(spaces_and_words[start:stop:2]) else " "
            )
        cursor = stop
    return "".join(parts + spaces_and_words[cursor:])
