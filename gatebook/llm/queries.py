"""Corpus operators with production settings. Each query takes a SparkSession and a directory of Parquet tables."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from gatebook.llm.backoff_scores import score_documents
from gatebook.llm.byte_bpe import ByteBpe, encode_and_decode
from gatebook.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from gatebook.llm.jaccard_join import mark_near_duplicates
from gatebook.llm.kd_search import quantize, top_inner_products
from gatebook.llm.line_dedup import remove_repeated_lines
from gatebook.llm.mixing import Recipe, plan_mix
from gatebook.llm.page_diff import extract_main_text
from gatebook.llm.rows import text_or_empty
from gatebook.llm.secret_scan import KNOWN_SECRET_RULES, RANDOM_KIND, scan_secrets
from gatebook.llm.toxicity import (
    ToxicityModel,
    labelled_sample,
    score_toxicity,
    train_toxicity_model,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
MIX = Recipe(weights=(3, 1, 2), budget=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    cleaned_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", col("clean_text").alias("text"), "n_lines", "n_removed"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for every 100th id. Scores are in units of 1/1024 squared."""
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 1024)
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 100 == 0), vectors_df, k=10
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    marked_df = mark_exact_duplicates(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "text",
            sha2(remove_whitespace(text_or_empty("text")), 256).alias("text_sha256"),
        )
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenized_df = tokenize_and_verify(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a data mix 1.5 times the corpus size."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the rule-based spans."""

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in KNOWN_SECRET_RULES),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    marked_df = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked_df.select("doc_id", "n_shingles", "component_id", "component_size")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model and count the words matched at each n-gram order."""
    scored_df = score_documents(read_table(spark, data_dir, "documents"), order=3)
    col_names = ("n_unknown", "n_unigram", "n_bigram", "n_trigram")
    match_cols = (
        col("matches")[order].alias(name) for order, name in enumerate(col_names)
    )
    return scored_df.select(
        "doc_id", "n_words", "log10_score", "perplexity", *match_cols
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the holdout set."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out about 20% for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(
        labelled_sample(read_table(spark, data_dir, "documents"), train_labels_df)
    )


def tokenize_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode ``docs``, and add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Token ids are hashed as little-endian 32-bit integers. The vocabulary directory defaults to ``$TOKENIZER_DIR``.
    """
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {VOCABULARY_FILE}"
        )
    bpe = ByteBpe.from_file(Path(vocab_dir) / VOCABULARY_FILE)
    return encode_and_decode(docs, bpe).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "ids_sha256": sha2("packed_ids", 256),
            "decoded_sha256": sha2("decoded_bytes", 256),
        }
    )


def sql_statement(name: str) -> str:
    """Return the DuckDB SQL equivalent of the query ``name``. Only available for queries expressible in SQL."""
    return (files("gatebook.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
