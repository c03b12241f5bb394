from pyspark.sql.functions import col

from gatebook.llm.rows import join_dedup_results
from tests.builders import values

RESULT_SCHEMA = "document long, rows long, kept boolean"


def test_deduplicates_skewed_keys_without_a_window(spark, capsys):
    df = spark.range(30_000, numPartitions=8).select((col("id") % 3).alias("id"))
    results_df = spark.createDataFrame(
        [(0, 10_000, True), (1, 10_000, False), (2, 10_000, True)], RESULT_SCHEMA
    )
    marked_df = join_dedup_results(df, col("id"), results_df)
    marked_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert values(marked_df.groupBy("id", "kept").count()) == [
        (0, False, 9_999),
        (0, True, 1),
        (1, False, 10_000),
        (2, False, 9_999),
        (2, True, 1),
    ]


def test_dedup_is_order_independent_with_arbitrary_columns(spark):
    def collect_kept_rows(sources: str) -> list:
        df = spark.createDataFrame(
            [(1, source) for source in sources], "id long, source string"
        )
        input_df = df.selectExpr(
            "*",
            "null AS `a.b`",
            "map(1, 2) AS twice",
            "1 AS twice",
            "2 AS rows",
            "3 AS _place",
        )
        marked_df = join_dedup_results(
            input_df,
            col("id"),
            spark.createDataFrame([(1, len(sources), True)], RESULT_SCHEMA),
        )
        assert marked_df.columns == [*input_df.columns, "kept"]
        return marked_df.filter("kept").collect()

    (kept_row,) = collect_kept_rows("abc")
    assert collect_kept_rows("cab") == [kept_row]
