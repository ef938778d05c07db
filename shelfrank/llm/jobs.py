"""Jobs that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.chat_trees import build_chat_trees
from shelfrank.llm.compression_quality import fit_compression_model, score_quality
from shelfrank.llm.corpus import (
    held_out,
    read_conversations,
    read_documents,
    read_labels,
    read_training_labels,
    get_tokenizer_path,
)
from shelfrank.llm.filter_audit import audit_standard_filters
from shelfrank.llm.fingerprints import fingerprint_documents
from shelfrank.llm.jaccard_join import JaccardSettings, cluster_near_duplicates
from shelfrank.llm.language_id import fit_language_model, identify_languages
from shelfrank.llm.line_dedup import remove_repeated_runs
from shelfrank.llm.mixing import Mixture, mix_sources
from shelfrank.llm.packing import tokenize_into_pieces, pack_pieces
from shelfrank.llm.pii import detect_pii, fit_pii_model, redact_pii
from shelfrank.llm.pii_examples import generate_synthetic_examples
from shelfrank.llm.pii_patterns import PII_PATTERNS
from shelfrank.llm.quality_rules import apply_quality_rules, fit_quality_rules
from shelfrank.llm.spelling_variants import group_spelling_variants, extract_letter_runs
from shelfrank.llm.toxicity import fit_toxicity_model, score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
# Training mixture: four sources are upweighted, and every other source has weight 1.
TARGET_MIX = Mixture({"src0": 8, "src1": 6, "src2": 4, "src3": 3}, other_weight=1)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint hashes and their positions."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint.*"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from its nearest labelled examples, returned as evidence."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out(), "score", _predicted_label(TOXICITY_THRESHOLD), "evidence"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard index of at least 0.8."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), JaccardSettings(count_links=False)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the fixed and learned rules."""
    docs = read_documents(spark, data_dir)
    forest = fit_quality_rules(docs, read_training_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = apply_quality_rules(docs, forest)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    cleaned = remove_repeated_runs(read_documents(spark, data_dir))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def mixed_corpus(
    spark: SparkSession, data_dir: str, mixture: Mixture = TARGET_MIX
) -> DataFrame:
    """Sample one shuffled epoch that matches the target source weights."""
    return mix_sources(read_documents(spark, data_dir), mixture)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def chat_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format all conversations as prefix trees of tokens, with positions, masks and intervals."""
    tokenizer_path = get_tokenizer_path(CHAT_TOKENIZER, tokenizer_dir)
    return build_chat_trees(read_conversations(spark, data_dir), tokenizer_path)


def compression_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by how much better it compresses with high- than low-quality text."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_compression_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", held_out(), "score", _predicted_label(QUALITY_THRESHOLD), "margin"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into 4,096-token sequences, with a checksum for each piece."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word to a much more frequent word at edit distance 1, if there is one."""
    return group_spelling_variants(extract_letter_runs(read_documents(spark, data_dir)))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and losses per source at each step of every ordering of the five filters."""
    return audit_standard_filters(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a SHA-256 digest of the pattern matches."""
    docs = read_documents(spark, data_dir)
    detections = detect_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    count_exprs = (
        f"bigint(size(filter(matches, s -> s.kind = '{k}'))) AS n_{k}"
        for k in PII_PATTERNS
    )
    return detections.withColumn(
        "matches", F.expr("filter(spans, s -> s.by_pattern)")
    ).select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(_format_spans("matches"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("matches")).cast("long").alias("n_tagged"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII redacted."""
    docs = read_documents(spark, data_dir)
    redacted = redact_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    updated_cols = {
        "text": F.col("redacted"),
        "n_chars": F.length("redacted").cast("long"),
    }
    return redacted.withColumns(updated_cols).select(docs.columns)


def _format_spans(spans_col: str) -> Column:
    entries = F.transform(
        spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
