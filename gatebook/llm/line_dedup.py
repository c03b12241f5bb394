"""Deduplicate passages across a corpus using sliding windows of lines. No Python code runs on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from gatebook.llm.rows import (
    WHITESPACE,
    join_results,
    document_key,
    require_positive,
    text_or_empty,
    unique_column_name,
)
from gatebook.plans.joins import lookup_join
from gatebook.plans.scratch import materialize, materialize_result

_RANGES_TYPE = "array<struct<start:int,end:int>>"


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each run of ``window`` lines that already occurs in a lower-id document or earlier in the same one.

    Adds ``clean_text``, ``n_lines``, ``n_removed`` and ``removed``, the merged, zero-based ``[start, end)`` line
    ranges covered by duplicate windows.

    Text is split on line feeds, and trimmed lines are compared using a 128-bit hash per window. Blank lines do not
    count towards a window and are removed only inside a duplicate one. Text with too few lines is unchanged; null or
    empty text is a single blank line. Duplicate rows count as one document and are not deduplicated against each other.

    Only hashes are compared, and first occurrences are found with partial aggregation, so a passage that appears in
    every document does not create a hot key. The text is shuffled once, for the join with the duplicate ranges.
    """
    require_positive(window=window)
    key = document_key(id_col, text_col)
    lines = split(text_or_empty(text_col), "\n")
    doc_lines = docs.select(key.alias("document"), lines.alias("lines"))
    duplicate_ranges = materialize_result(
        docs.sparkSession,
        lambda: _find_duplicate_ranges(
            materialize(_hash_line_windows(doc_lines, window))
        ),
    )

    lines_col = unique_column_name(docs, "_lines")
    ranges_col = unique_column_name(docs, "_ranges")
    # A partition's ranges are much smaller than its text. Unlike sort-merge, a shuffle hash join avoids sorting the text.
    hinted_ranges = duplicate_ranges.withColumnRenamed("ranges", ranges_col).hint(
        "shuffle_hash"
    )
    joined = join_results(docs, key, hinted_ranges).withColumn(lines_col, lines)
    removed_ranges = coalesce(ranges_col, array().cast(_RANGES_TYPE))
    output_columns = {
        "clean_text": array_join(
            _lines_outside_ranges(col(lines_col), removed_ranges), "\n"
        ),
        "n_lines": size(lines_col).cast("long"),
        "n_removed": aggregate(
            removed_ranges,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed": removed_ranges,
    }
    return joined.withColumns(output_columns).drop(lines_col, ranges_col)


def _hash_line_windows(doc_lines: DataFrame, window: int) -> DataFrame:
    """Return ``(document, start, end, digest)`` for each sliding window of ``window`` non-blank lines."""

    def trim_and_index(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(WHITESPACE)).alias("line")
        )

    def hash_window(first_line: Column, index: Column) -> Column:
        window_lines = F.slice("filled", index + 1, window)
        return struct(
            first_line["number"].alias("start"),
            (get("filled", index + window - 1)["number"] + 1).alias("end"),
            unhex(
                substring(sha2(array_join(window_lines["line"], "\n"), 256), 1, 32)
            ).alias("digest"),
        )

    non_blank_lines = F.filter(
        transform("lines", trim_and_index), lambda entry: entry["line"] != ""
    )
    return (
        doc_lines.select("document", non_blank_lines.alias("filled"))
        .select("document", inline(transform("filled", hash_window)))
        .filter(col("end").isNotNull())
    )


def _find_duplicate_ranges(windows: DataFrame) -> DataFrame:
    """Return ``(document, ranges)``, the line ranges of all windows except the first occurrence of each digest."""
    position = struct("document", "start")
    duplicate_digests = (
        windows.groupBy("digest")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        lookup_join(windows, duplicate_digests, "digest", "inner")
        .filter(position != col("first"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("later"))
        .select("document", _merge_ranges(col("later")).alias("ranges"))
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""
    opening = F.filter(
        ranges,
        lambda span, i: coalesce(get(ranges, i - 1)["end"] < span["start"], lit(True)),
    )
    closing = F.filter(
        ranges,
        lambda span, i: coalesce(span["end"] < get(ranges, i + 1)["start"], lit(True)),
    )
    return arrays_zip(opening["start"], closing["end"]).cast(_RANGES_TYPE)


def _lines_outside_ranges(lines: Column, ranges: Column) -> Column:
    """Return the lines not covered by ``ranges``, which must be sorted."""

    def slice_gap_before(index: Column) -> Column:
        start = coalesce(get(ranges, index - 1)["end"], lit(0))
        end = coalesce(get(ranges, index)["start"], size(lines))
        return F.slice(lines, start + 1, end - start)

    return flatten(transform(sequence(lit(0), size(ranges)), slice_gap_before))
