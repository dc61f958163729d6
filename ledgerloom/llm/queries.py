"""Run each operator with its production parameters on a folder with ``documents``, ``labels`` and ``benchmark``.

Models are fitted on a training split and the remaining documents are flagged as ``held_out``, so that
every run can be evaluated against unseen labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from ledgerloom.llm import quality_ranking
from ledgerloom.llm.chosen_path import jaccard_join
from ledgerloom.llm.decontamination import find_contamination
from ledgerloom.llm.exact_copies import find_exact_duplicates
from ledgerloom.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from ledgerloom.llm.language_id import fit_languages, identify_languages
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.quality_rules import apply_quality_rules
from ledgerloom.llm.repeated_spans import remove_repeats
from ledgerloom.llm.secret_scan import PATTERNS, scan_secrets
from ledgerloom.llm.tables import read_table
from ledgerloom.llm.token_shards import new_shard_folder, write_token_shards
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.llm.toxicity import fit_toxicity, score_toxicity

PASS_SCORE = 0.3
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True)
    ).alias("held_out")


def _read_training_labels(
    spark: SparkSession, folder: str, label_column: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out)
        .select("doc_id", col(label_column).alias("label"))
    )


def _prediction_column() -> Column:
    return (col("score") >= PASS_SCORE).cast("int").alias("predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class id and near-duplicate count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers within its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = apply_quality_rules(read_table(spark, folder, "documents"))
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, from a model trained on 75% of the labels."""
    documents = read_table(spark, folder, "documents")
    is_held_out = held_out(4, 2)
    model = fit_toxicity(
        documents, _read_training_labels(spark, folder, "toxic", is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out, "score", _prediction_column()
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and corpus quantile, from a model trained on 80% of the labels."""
    documents = read_table(spark, folder, "documents")
    is_held_out = held_out(5, 0)
    labels = _read_training_labels(spark, folder, "quality", is_held_out)
    ranker = quality_ranking.fit_ranker(
        documents, quality_ranking.preferences_from_labels(labels)
    )
    ranked = quality_ranking.rank_documents(documents, ranker)
    scored = quality_ranking.apply_quantile_cutoff(
        ranked, quality_ranking.find_cutoff_quantile(ranked, labels), PASS_SCORE
    )
    return scored.select(
        "doc_id", is_held_out, "score", _prediction_column(), "quantile"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets in each document, plus counts and a digest of those matching known patterns.

    Spans for known patterns cover the whole match, so the span of an assignment starts at the keyword.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    known_kinds = [pattern.kind for pattern in PATTERNS]
    patterns = [pattern._replace(whole_match=True) for pattern in PATTERNS]
    return scan_secrets(read_table(spark, folder, "documents"), patterns).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main language and language span count, from a model trained on 80% of the documents."""
    documents = read_table(spark, folder, "documents")
    is_held_out = held_out(5, 0)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out, "lang_pred", "score", size("spans").alias("n_spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = plan_mix(read_table(spark, folder, "documents"), **MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more, returning each document's removal counts and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def training_shards(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    rank_file: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token sequences to ``output_folder``, or to the warehouse, and return the index."""
    documents = read_table(spark, folder, "documents")
    return write_token_shards(
        documents, Vocabulary.load(rank_file), output_folder or new_shard_folder(spark)
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents (total, good and toxic) that five standard filters remove per source, for every filter order."""
    label_flags = bool_or(col("quality") == 1).alias("is_good"), bool_or(
        col("toxic") == 1
    ).alias("is_toxic")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(*label_flags)
    filter_results = evaluate_standard_filters(
        read_table(spark, folder, "documents")
    ).join(labels, "doc_id", "left")
    removal_metrics = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    return audit_filters(
        filter_results, STANDARD_FILTERS, col("source"), removal_metrics
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size, the id retained for that group, and a digest of the text."""
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    duplicate_groups = find_exact_duplicates(
        read_table(spark, folder, "documents"), keep=["doc_id", digest]
    )
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
