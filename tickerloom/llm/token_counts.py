"""Exact token counts, computed without transferring tokens out of the tokenizer's process."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerloom.llm.batches import (
    split_by_size,
    map_texts,
    sizes_to_offsets,
    segment_sums,
)
from tickerloom.llm.vocabulary import (
    adds_leading_space,
    splits_on_whitespace,
    read_vocabulary,
)

# A single space between two letters or digits, which no normalizer merges with its neighbours.
SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

# Pre-tokenizers that always split at such a space.
WORD_PRE_TOKENIZERS = ("ByteLevel", "Whitespace", "WhitespaceSplit", "BertPreTokenizer")

ENCODE_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer wrapper that returns only token counts.

    Attributes:
        lengths: Encodes a batch of texts and returns the number of tokens in each.
        resume_with: Prefix that replaces the space at a chunk boundary, so that chunk counts sum to
            the count of the full text. ``None`` if splitting is not known to be safe, in which
            case texts are encoded without chunking.
    """

    lengths: Callable[[list[str]], list[int]]
    resume_with: str | None

    @classmethod
    def load(cls, path: str) -> "TokenCounter":
        """Load a SentencePiece ``.model`` or a Tokenizers ``.json`` file."""
        if path.endswith(".model"):
            processor = SentencePieceProcessor(model_proto=read_vocabulary(path))
            can_split = adds_leading_space(processor) and splits_on_whitespace(
                processor
            )
            return cls(partial(_piece_lengths, processor), "" if can_split else None)
        if path.endswith(".json"):
            config_bytes = read_vocabulary(path)
            tokenizer = Tokenizer.from_buffer(config_bytes)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            can_split = _splits_at_spaces(json.loads(config_bytes))
            return cls(
                partial(_encoding_lengths, tokenizer), " " if can_split else None
            )
        raise ValueError(f"a tokenizer file ends in .model or .json, unlike {path}")

    def split(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
        start = 0
        prefix = ""
        can_split = self.resume_with is not None
        while can_split and (
            boundary := SAFE_BOUNDARY_PATTERN.search(text, start + chunk_chars)
        ):
            yield prefix + text[start : boundary.start()]
            start, prefix = boundary.end(), self.resume_with
        yield prefix + text[start:]

    def count(self, texts: pa.Array, chunk_chars: int) -> pa.Array:
        """Count the tokens in each text, encoding chunks in batches of similar byte size."""
        chunks_per_text = [
            list(self.split(text, chunk_chars)) for text in texts.to_pylist()
        ]
        chunks = [chunk for parts in chunks_per_text for chunk in parts]
        lengths = np.zeros(len(chunks), np.int64)
        for batch in split_by_size(
            [len(chunk.encode()) for chunk in chunks], ENCODE_BATCH_BYTES
        ):
            lengths[batch] = self.lengths(chunks[batch])
        return pa.array(
            segment_sums(
                lengths, sizes_to_offsets([len(parts) for parts in chunks_per_text])
            )
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 2048
) -> DataFrame:
    """Add each text's UTF-8 size, ``n_bytes``, and token count, ``n_tokens``, without a shuffle.

    The count matches what the tokenizer library returns for the full text, with no special tokens,
    truncation or padding. Both values are zero for a null or empty text.

    Rows are processed independently, so duplicates and null ids need no special handling, and empty
    input gives empty output. Input columns pass through unless an output column has the same name.
    """
    counter = TokenCounter.load(tokenizer_path)
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_tokens": map_texts(
                "text", partial(counter.count, chunk_chars=chunk_chars), "long"
            ),
        }
    )


def _piece_lengths(processor: SentencePieceProcessor, texts: list[str]) -> list[int]:
    return [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _encoding_lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    return [
        len(ids) for ids in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _splits_at_spaces(config: dict) -> bool:
    """Check for word-level pre-tokenization with no normalizer or space-sensitive added token."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") in WORD_PRE_TOKENIZERS
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
        and not any(
            " " in token["content"] or token.get("rstrip") for token in added_tokens
        )
    )
