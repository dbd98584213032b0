"""Near-duplicate document detection with SimHash fingerprints (Charikar, STOC 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import map_texts
from tickerloom.llm.components import connected_components, min_value_per_component
from tickerloom.llm.frames import row_key, select_one_per_key, stored, workspace
from tickerloom.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_links

SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: a long with the bits set in over half of its XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    ``shingle_words`` forms a single shingle. Null text or text without words gives zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before the search, which has no false negatives. Texts without words
    all have fingerprint zero, so they share a component. A null ``doc_id`` is linked like any other,
    but is never chosen as a component id. Columns other than ``doc_id`` and ``text`` are ignored.
    Empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
        lowest id in its component) and ``kept`` (true for that document and duplicates of its row).
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.format_string("%016x", "node").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        (F.col("key") == F.col("keeper")).alias("kept"),
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the lowest id in each component of ``find_simhash_duplicates``.

    Duplicate rows are kept once, and ties on id are broken by the rows' values. All columns pass
    through unchanged, regardless of their names.
    """
    canonical_rows = _with_canonical_keys(docs, shingle_words, max_distance).filter(
        "key = keeper"
    )
    return select_one_per_key(docs, row_key(), canonical_rows.select("key").distinct())


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and its component's canonical key (``keeper``)."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    nulls_last = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    with workspace(docs.sparkSession) as store:
        fingerprints = store(
            docs.select(
                row_key().alias("key"), fingerprint("text", shingle_words).alias("node")
            )
        )
        nodes = store(
            fingerprints.groupBy("node").agg(F.min(nulls_last).alias("value"))
        )
        components = connected_components(
            find_hamming_links(nodes.select("node"), max_distance), store
        )
        canonical_keys = min_value_per_component(nodes, components).selectExpr(
            "node", "value.key AS keeper"
        )
        return stored(fingerprints.join(canonical_keys, "node"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))
