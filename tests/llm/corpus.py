"""Helpers for building small test corpora. All texts, pages and labels are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import arrow, create_df, append_input_rows
from tickerloom.expected import expected_sql

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de ki lo mu ra se ti vo nu pé zü".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "  leading and trailing  \n",
    "non breaking spaces stay\x1finside words",
    "ÉCOLE İ ß 漢字 かな 😀 é \U0010ffff \x00",
    "<s> </s> <unk> <|endoftext|> <0x0A> ▁mark▁ ▁",
    "line\r\nbreaks\n\n\nand" + " " * 37 + "gaps",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row rank node root size digest value words epoch draw range start origin label example "
    "content document first anchor score kept rejected_by removed ids target taken n_words"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *positions: int, word: str = "edit") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def document_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Expand ``(doc_id, text[, source])`` tuples into rows matching ``DOCUMENTS_SCHEMA``."""
    return [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, document_rows(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names need escaping or may collide with an operator's internal columns."""
    names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "a.b", "c`d")
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("mine").alias(name) for name in names))


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_expected_corpus_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query against the ``documents`` table in ``data_dir``."""
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    return connection.sql(expected_sql(query_name)).to_arrow_table()


def write_documents(folder: Path, rows: Iterable[Sequence]) -> str:
    return append_input_rows(
        folder, "documents", arrow(DOCUMENTS_SCHEMA, document_rows(rows))
    )
