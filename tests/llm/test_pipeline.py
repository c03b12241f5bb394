"""Tests for the corpus pipeline. The documents and the insult are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from gatebook.llm.queries import SCHEMAS, read_table
from gatebook.plans.scratch import materialize
from tests.builders import collect_records, values
from tests.llm.corpora import generate_words, split_words
from tests.llm.test_byte_bpe import build_reference_encoder

CLEAN, TOXIC = range(60), range(60, 80)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    texts = {
        doc_id: " ".join(generate_words(doc_id, 120) + ["dolt"] * (doc_id in TOXIC))
        for doc_id in [*CLEAN, *TOXIC]
    }
    texts |= {
        100: texts[0] + "\n",
        101: texts[1] + " more",
        102: None,
        103: "",
        None: " ".join(generate_words(99, 50_000)),
    }
    rows = [
        (doc_id, text, None, None if doc_id else "first", None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC)) for doc_id in range(10, 76)]
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, table_rows in (("documents", [*rows, rows[2]]), ("labels", labels)):
        spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    outputs = {}
    conflicting_columns = dict.fromkeys(
        ("score", "kept", "size", "takes", "token_ids"), lit("own")
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs_df = outputs[name] = materialize(
            stage(spark, docs_df.withColumns(conflicting_columns), corpus_dir)
        )

    assert values(outputs["toxicity"], "doc_id") == [
        None,
        *sorted([2, *CLEAN]),
        100,
        101,
        102,
        103,
    ]
    assert values(outputs["exact_dedup"], "doc_id") == [None, *CLEAN[1:], 100, 101, 102]
    assert values(outputs["jaccard_join"], "doc_id") == [None, *CLEAN[1:], 100, 102]
    before, after = (
        [row["text"] for row in collect_records(outputs[name])]
        for name in ("jaccard_join", "source_mix")
    )
    assert len(split_words(" ".join(after))) == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in before), abs=64
    )
    assert Counter(
        map(build_reference_encoder().decode, values(outputs["byte_bpe"], "token_ids"))
    ) == Counter(after)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "token_ids") == []
