"""Tests for the corpus queries and pipeline on sample and empty tables."""

import hashlib
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html.parser import HTMLParser

import duckdb
import pyarrow.parquet as pq
import pytest

from gatebook.llm import queries
from gatebook.plans import scratch
from tests.builders import sorted_rows
from tests.llm.corpora import split_words
from tests.llm.test_byte_bpe import build_reference_encoder
from tests.llm.test_secret_scan import reference_secret_spans

SQL_QUERY_NAMES = [
    "line_dedup",
    "top_k_search",
    "exact_dedup",
    "jaccard_join",
    "backoff_scores",
]
QUERY_NAMES = [
    *SQL_QUERY_NAMES,
    "bpe_round_trip",
    "source_mix",
    "secret_scan",
    "html_extraction",
    "toxicity_scores",
]


def run_all_queries(spark, data_dir: str):
    """Run the queries concurrently, since a single query on these small tables leaves cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        run_query = lambda name: getattr(queries, name)(
            spark.newSession(), data_dir
        ).toArrow()
        return {name: pool.submit(run_query, name) for name in QUERY_NAMES}


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all_queries(spark, sample_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in queries.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def up_to_rounding(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(results, sample_dir, name):
    with duckdb.connect() as connection:
        for table in queries.SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.sql_statement(name)).to_arrow_table()
    actual = results[name].result()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert sorted_rows(actual) == [
        tuple(map(up_to_rounding, row)) for row in sorted_rows(expected)
    ]


def test_empty_tables_return_no_rows_with_same_column_types(spark, empty_dir, results):
    for name, future in run_all_queries(spark, empty_dir).items():
        assert (len(future.result()), future.result().schema.types) == (
            0,
            results[name].result().schema.types,
        )


@pytest.mark.parametrize(
    "name", ["line_dedup", "exact_dedup", "source_mix", "secret_scan"]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, data_root, monkeypatch, name
):
    steps, original_stored = [], scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, folder: steps.append(df) or original_stored(df, folder),
    )
    steps.append(getattr(queries, name)(spark, str(data_root / "sf0.001")))
    plans = "".join(
        step._jdf.queryExecution().executedPlan().toString() for step in steps
    )
    assert [
        word
        for word in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
        if word in plans
    ] == []


def test_token_digests_match_reference_encoder(results, sample_dir):
    encoder, expected = build_reference_encoder(), []
    for doc_id, text in sorted(
        read_column_by_id(sample_dir, "documents", "text").items()
    ):
        ids = encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(text.encode()),
            )
        )
    assert sorted_rows(results["bpe_round_trip"].result()) == expected


def test_secret_digests_match_reference_regexes(results, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    rows = results["secret_scan"].result().to_pylist()
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = reference_secret_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert row["base_sha256"] == sha256(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row["spans"].split(","))


def test_source_mix_allocates_full_budget(results, sample_dir):
    sources = read_column_by_id(sample_dir, "documents", "source")
    rows = results["source_mix"].result().to_pylist()
    targets = {sources[row["doc_id"]]: row["target"] for row in rows}
    planned_counts = Counter()
    for row in rows:
        planned_counts[sources[row["doc_id"]]] += row["taken"]
    total_words = sum(
        len(split_words(text))
        for text in read_column_by_id(sample_dir, "documents", "text").values()
    )
    assert sum(targets.values()) == pytest.approx(1.5 * total_words)
    assert planned_counts == pytest.approx(targets, abs=queries.MIX.block_words)


def test_extracted_text_matches_article_element(results, sample_dir):
    def extract_article(html: str) -> str:
        parser, fragments = HTMLParser(), []
        parser.handle_data = fragments.append
        parser.feed(
            html[html.index("<article>") : html.index("</article>")] + "</article>"
        )
        return " ".join(" ".join(fragments).split())

    actual = {
        row["page_id"]: row["text"]
        for row in results["html_extraction"].result().to_pylist()
    }
    assert actual == {
        page_id: extract_article(html)
        for page_id, html in read_column_by_id(sample_dir, "pages", "html").items()
    }


def test_toxicity_recall_and_precision_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) >= 0.9
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) >= 0.95
