"""Jobs that run each corpus operator on the full tables of a data directory, with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.embedding_dedup import find_embedding_duplicates
from tickerloom.llm.html_extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tickerloom.llm.mixing import plan_mix, round_robin_weights
from tickerloom.llm.pieces import decode_pieces, encode_pieces
from tickerloom.llm.quality_classifier import score_quality, train_quality_model
from tickerloom.llm.quality_rules import apply_rules
from tickerloom.llm.simhash import find_simhash_duplicates
from tickerloom.llm.substring_dedup import remove_repeated_passages
from tickerloom.llm.token_counts import count_tokens
from tickerloom.llm.toxicity import score_toxicity, train_toxicity
from tickerloom.sources import files

__all__ = [
    "embedding_near_duplicates",
    "deduplicated_passages",
    "source_mix",
    "simhash_near_duplicates",
    "page_main_texts",
    "document_token_counts",
    "document_toxicity",
    "quality_rule_verdicts",
    "document_quality_scores",
    "document_segmentations",
]

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)

# Marker word count thresholds: toxic text is mild below the first and severe at or above the second.
SEVERITY_STEPS = (3, 6)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``{name}.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component, at a cosine similarity of 0.98 within a label."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without passages seen in earlier documents, and the removed spans."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words a corpus-sized data mix takes from each document, over up to 3 epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its component, at Hamming distance <= 2."""
    return find_simhash_duplicates(_read_texts(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    weights = fit_token_weights(label_by_markup(pages))
    return extract_main_text(pages, weights).select("page_id", "url", "text", "n_chars")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str = PIECE_MODEL,
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context length ``limit``."""
    counts = count_tokens(_read_texts(spark, data_dir), tokenizer_path)
    return counts.drop("text").withColumn("over_limit", F.col("n_tokens") > limit)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (harmless) to 3 (severe), and its prediction."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels, marker_steps=SEVERITY_STEPS)
    return score_toxicity(docs, model).drop("text")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is too short or repetitive, and whether it is kept."""
    return apply_rules(_read_texts(spark, data_dir), with_statistics=True).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def document_quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's quality score and prediction, holding out 25% of ids from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = train_quality_model(docs, labels, metadata=["n_chars"])
    return score_quality(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_segmentations(
    spark: SparkSession, data_dir: str, model_path: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's top four segmentations, and whether the best round-trips to its text."""
    decoded = decode_pieces("ids", model_path)
    return encode_pieces(_read_texts(spark, data_dir), model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "score",
        "alternatives",
        (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
