"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words get positive scores and tags negative ones, based on how often each token kind occurs inside
the main text of labelled pages. A linear scan then finds the span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import map_texts, sanitize_utf8
from tickerloom.llm.frames import bounded_sample, stored
from tickerloom.llm.html_tokens import Page, Token

BLOCK_SEPARATOR = "\n\n"

# A token's kind is its zone, whether its block is mostly links, and its role.
TokenKind = tuple[str, bool, str]
TOKEN_KIND_COLUMNS = ("zone", "linked", "role")

# Smoothing: the prior's pseudo-count in tokens, and the epsilon that keeps it away from 0 and 1.
PRIOR_TOKENS, PRIOR_DOUBT = 10, 1e-4


@dataclass(frozen=True)
class TokenWeights:
    """Scores for each token kind.

    Attributes:
        counts: For each kind, the number of labelled tokens inside a main text and in total.
        tag_cost: The maximum penalty for a tag, relative to a maximum word score of 1.
    """

    counts: Mapping[TokenKind, tuple[int, int]] = field(default_factory=dict)
    tag_cost: float = 8.0

    def of(self, kind: TokenKind) -> float:
        """Return the score of one word (positive) or one tag (negative) of this kind."""
        zone, linked, role = kind
        is_likely_content = (
            not linked and role != "container"
            if zone == "unmarked"
            else zone == "article"
        )
        prior = 1 - PRIOR_DOUBT if is_likely_content else PRIOR_DOUBT
        inside_count, total_count = self.counts.get(kind, (0, 0))
        content_prob = (inside_count + PRIOR_TOKENS * prior) / (
            total_count + PRIOR_TOKENS
        )
        return content_prob if role == "text" else self.tag_cost * (content_prob - 1)


def label_by_markup(pages_df: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Sample up to ``sample_rows`` pages and add the marked-up article as ``main_text``.

    The label is null for pages whose markup does not clearly identify an article.
    """
    sample_df = stored(bounded_sample(pages_df.select("html"), sample_rows))
    return sample_df.withColumn(
        "main_text", map_texts("html", _extract_marked_texts, "string")
    )


def fit_token_weights(labelled_df: DataFrame, tag_cost: float = 8.0) -> TokenWeights:
    """Fit weights by counting token kinds inside and outside the ``main_text`` of each ``html``.

    Blocks in ``main_text`` are separated by blank lines; unlabelled rows are ignored. Each page is
    also counted with its semantic markup ignored, which trains the weights for pages that have
    none. Unseen kinds keep their prior weight.
    """
    counts_df = labelled_df.select(
        sanitize_utf8("html"), sanitize_utf8("main_text")
    ).mapInArrow(
        _count_token_kinds,
        "zone string, linked boolean, role string, inside long, total long",
    )
    totals = (
        counts_df.groupBy(*TOKEN_KIND_COLUMNS)
        .agg(F.sum("inside"), F.sum("total"))
        .collect()
    )
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in totals}, tag_cost)


def extract_main_text(pages_df: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page, and its length in code points, ``n_chars``.

    Scripts, styles and elements marked as boilerplate (menus, ads, forms, comments, etc.) are
    removed, even inside the article. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined by a blank line. One ``<br>`` is whitespace; two end a block.
    The text is empty if the page is null or has no content words. Malformed HTML is parsed on a
    best-effort basis. If two spans have the same score, the first is used.

    Rows are processed independently, so duplicates and null ids need no special handling, and empty
    input gives empty output. Other columns pass through, but existing ``text`` and ``n_chars``
    columns are overwritten.
    """
    text = map_texts("html", partial(_extract_main_texts, weights=weights), "string")
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def max_sum_slice(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    best_slice = slice(0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            best_slice = slice(start, i + 1)
    return best_slice


def _extract_main_texts(sources: pa.Array, weights: TokenWeights) -> pa.Array:
    def extract_text(source: str) -> str:
        tokens = list(Page(source).tokens().values())
        return _render_text(
            tokens[max_sum_slice(weights.of(t[:3]) * t.size for t in tokens)]
        )

    return pa.array(map(extract_text, sources.to_pylist()), pa.string())


def _extract_marked_texts(sources: pa.Array) -> pa.Array:
    def extract_marked_text(source: str) -> str | None:
        tokens = [t for t in Page(source).tokens().values() if t.zone != "outside"]
        is_ambiguous = any(t.zone == "unmarked" for t in tokens)
        return None if is_ambiguous else _render_text(tokens) or None

    return pa.array(map(extract_marked_text, sources.to_pylist()), pa.string())


def _render_text(tokens: Sequence[Token]) -> str:
    return BLOCK_SEPARATOR.join(text for text, _ in _blocks(tokens))


def _blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[int]]]:
    """Yield the text of each non-empty block and the indices of its tokens that contain words."""
    parts, text_indices, line_breaks = [], [], 0
    for i, token in enumerate([*tokens, Token("", False, "container", "", 1)]):
        if token.role == "text":
            parts.append(token.content)
            if token.size:
                text_indices.append(i)
                line_breaks = 0
        elif token.content == "br" and not line_breaks:
            parts.append(" ")
            line_breaks = 1
        elif token.role != "inline" or token.content == "br":
            if text_indices:
                yield " ".join("".join(parts).split()), text_indices
            parts, text_indices = [], []


def _count_token_kinds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside_counts, total_counts = Counter(), Counter()
    for batch in batches:
        for source, main_text in zip(*batch.columns, strict=True):
            for token, is_inside in _label_tokens(source.as_py(), main_text.as_py()):
                inside_counts[token[:3]] += token.size * is_inside
                total_counts[token[:3]] += token.size
    if total_counts:
        rows = [
            (*kind, inside_counts[kind], count) for kind, count in total_counts.items()
        ]
        columns = map(pa.array, zip(*rows, strict=True))
        yield pa.record_batch(list(columns), [*TOKEN_KIND_COLUMNS, "inside", "total"])


def _label_tokens(source: str, main_text: str) -> Iterator[tuple[Token, bool]]:
    """Yield a page's zoned and bare tokens, flagging those in the span matching ``main_text``."""
    page = Page(source)
    label_blocks = {
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    }
    zoned_tokens = page.tokens()
    positions = list(zoned_tokens)
    tokens = list(zoned_tokens.values())
    blocks = list(_blocks(tokens))
    matched_blocks = blocks[
        max_sum_slice(len(text) if text in label_blocks else -1 for text, _ in blocks)
    ]
    if not matched_blocks:
        return
    first = matched_blocks[0][1][0]
    last = matched_blocks[-1][1][-1]
    while first > 0 and _is_boundary_tag(tokens[first - 1]):
        first -= 1
    while last + 1 < len(tokens) and _is_boundary_tag(tokens[last + 1]):
        last += 1
    for pos, token in [*zoned_tokens.items(), *enumerate(page.bare_tokens())]:
        yield token, positions[first] <= pos <= positions[last]


def _is_boundary_tag(token: Token) -> bool:
    """Check whether a token adjacent to the main text is part of it, e.g. its first block's tag."""
    if token.role == "text":
        return not token.size
    return token.role != "container" or token.zone == "article"
