"""Build a training corpus: filter toxic text, remove exact and near duplicates, mix sources, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last return only the ``documents`` columns. Null text is
treated as empty, null ids sort last, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from gatebook import build_session
from gatebook.llm.exact_dedup import mark_exact_duplicates
from gatebook.llm.jaccard_join import mark_near_duplicates
from gatebook.llm.mixing import apply_mix, plan_mix
from gatebook.llm.queries import (
    MIX,
    TOXICITY_THRESHOLD,
    read_table,
    tokenize_and_verify,
    toxicity_model,
)
from gatebook.llm.toxicity import score_toxicity
from gatebook.plans.scratch import ScratchTable, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Empty texts and duplicates are kept."""
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored.filter(col("score") < TOXICITY_THRESHOLD).select(DOCUMENT_COLUMNS)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest. Also removes duplicate rows."""
    return mark_exact_duplicates(docs).filter("kept").select(DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts with no words are never near duplicates."""
    return mark_near_duplicates(docs).filter("kept").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit one row each time the mix samples a document, preserving its id. Documents with no words are dropped."""
    mixed = apply_mix(plan_mix(docs, MIX))
    return mixed.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus digests of the ids and of the decoded text."""
    tokenized = tokenize_and_verify(docs)
    return tokenized.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    (_, first_stage), *remaining_stages = STAGES
    table = ScratchTable(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        table.replace(stage(spark, table.rows, sf_dir))
    return table.rows


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    options = parser.parse_args()
    with scratch_scope():
        run(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
