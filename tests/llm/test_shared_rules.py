"""Tests for invariants shared by all document operators."""

import pytest
from pyspark.sql.functions import lit

from gatebook.llm.backoff_scores import score_documents
from gatebook.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from gatebook.llm.exact_dedup import mark_exact_duplicates
from gatebook.llm.jaccard_join import mark_near_duplicates
from gatebook.llm.line_dedup import remove_repeated_lines
from gatebook.llm.mixing import Recipe, plan_mix
from gatebook.llm.secret_scan import scan_secrets
from gatebook.llm.toxicity import ToxicityModel, score_toxicity
from tests.builders import sorted_rows
from tests.llm.corpora import documents

SINGLE_BYTE_BPE = ByteBpe.from_ranks({bytes([byte]): byte for byte in range(256)})

# Operator name -> (operator, one of its output columns).
OPERATORS = {
    "line_dedup": (remove_repeated_lines, "removed"),
    "exact_dedup": (mark_exact_duplicates, "kept"),
    "jaccard_join": (mark_near_duplicates, "n_shingles"),
    "byte_bpe": (
        lambda df: decode_tokens(encode_texts(df, SINGLE_BYTE_BPE), SINGLE_BYTE_BPE),
        "token_ids",
    ),
    "mixing": (lambda df: plan_mix(df, Recipe(weights=[1])), "size"),
    "secret_scan": (scan_secrets, "secrets"),
    "backoff_scores": (score_documents, "matches"),
    "toxicity": (
        lambda df: score_toxicity(df, ToxicityModel({"a": 1.0}, 0.1)),
        "score",
    ),
}
INTERNAL_COLUMN_NAMES = "source document _document _Document_ _rest _fields _lines _ranges lines value set rows a.b".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_unrelated_columns(spark, name):
    operator, output_column = OPERATORS[name]
    df = documents(
        spark, ["a b", "a b", "c", None, "", None], ids=[1, 1, 1, None, None, 2]
    )
    df = df.select(
        "*",
        *(
            lit("own").alias(column)
            for column in [*INTERNAL_COLUMN_NAMES, output_column.upper()]
        )
    )
    actual = operator(df).toArrow()

    passthrough_columns = ["doc_id", "text", *INTERNAL_COLUMN_NAMES]
    assert sorted_rows(actual.select(passthrough_columns)) == sorted_rows(
        df.toArrow().select(passthrough_columns)
    )
    assert [
        column for column in actual.column_names if column.lower() == output_column
    ] == [output_column]
    assert (
        actual[output_column].null_count == 0
        and "own" not in actual[output_column].to_pylist()
    )
