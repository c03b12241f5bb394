"""Extract the main text of web pages by diffing each page against its nearest neighbours in URL order.

Adjacent pages in a host's URL order usually share a template. Their lines are aligned by longest common subsequence
(LCS), and the shared lines are removed. Diffing cannot detect boilerplate that varies between pages, such as rotating
ads, and does not apply to hosts with a single page. Markup heuristics handle those cases.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    arrow_udf,
    col,
    concat_ws,
    equal_null,
    greatest,
    lower,
    md5,
    regexp_extract,
    size,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from gatebook.llm.batches import compress, decompress, limit_arrow_batch_size
from gatebook.llm.page_lines import Line, extract_visible_lines
from gatebook.llm.rows import (
    join_results,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from gatebook.plans.ordered import lead, previous, prefix_scan
from gatebook.plans.scratch import materialize, materialize_result

_URL_PATTERN = (
    r"(?s)\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)

# A neighbour sharing more than this fraction of a page's content duplicates its article, not just its template.
_SAME_ARTICLE_SHARE = 0.95
# If the markup identifies no article, use the innermost container with at least this fraction of the non-template text.
_MAIN_CONTAINER_SHARE = 0.6


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Replace the HTML column with ``text``, ``n_lines`` (visible lines) and ``n_shared`` (lines matching a neighbour).

    The text excludes template content, menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and
    user comments. HTML entities are decoded, whitespace is collapsed, and lines are joined with a space.

    Null HTML yields empty text. Pages with no host in their URL, or no other page on their host, use markup heuristics
    only. Rows with the same URL and HTML count as one page and get the same text. Ids are ignored.

    Neighbour pairing sorts only line hashes and splits large hosts into chunks. The HTML is shuffled once, compressed.
    """
    limit_arrow_batch_size(pages.sparkSession)
    key = unhex(md5(concat_ws("\0", text_or_empty(url_col), text_or_empty(html_col))))
    hashed_pages = pages.select(
        key.alias("document"),
        lower(regexp_extract(url_col, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url_col, _URL_PATTERN, 2).alias("path"),
        arrow_udf(_hash_lines, "array<long>")(text_or_empty(html_col)).alias("lines"),
    )
    pages_with_host = hashed_pages.filter(col("host") != "").dropDuplicates(
        ["document"]
    )
    shared_lines = materialize_result(
        pages.sparkSession,
        lambda: _shared_with_neighbours(materialize(pages_with_host)),
    )

    key_col, compressed_col, shared_col = (
        unique_column_name(pages, prefix) for prefix in ("_page", "_packed", "_shared")
    )
    compressed_pages = pages.withColumns(
        {
            key_col: key,
            compressed_col: arrow_udf(_compress_pages, "binary")(
                text_or_empty(html_col)
            ),
        }
    )
    joined = join_results(
        compressed_pages.drop(html_col),
        col(key_col),
        shared_lines.withColumnRenamed("shared", shared_col),
    )
    extract_udf = arrow_udf(
        _extract_main_text_batch, "text string, n_lines long, n_shared long"
    )
    return with_struct_fields(joined, extract_udf(compressed_col, shared_col)).drop(
        key_col, compressed_col, shared_col
    )


def _shared_with_neighbours(hashed_pages: DataFrame) -> DataFrame:
    """Return ``(document, shared)``, the indices of the page's lines that align with each nearest neighbour.

    Of the previous and next pages in URL order, the nearest shares more leading path segments. Both are used on a tie.
    """
    page = struct("path", "lines")
    non_empty_pages = hashed_pages.filter(size("lines") > 0).withColumn(
        "tie", F.hex("document")
    )
    with_neighbours = prefix_scan(
        non_empty_pages,
        ["host"],
        ["path", "tie"],
        before=previous(page),
        after=lead(page),
    )

    def score_path_similarity(neighbour_col: str) -> Column:
        segment_matches = zip_with(
            split("path", "[/?&]"), split(f"{neighbour_col}.path", "[/?&]"), equal_null
        )
        return array_position(array_append(segment_matches, False), False)

    def align_with(neighbour_col: str) -> Column:
        is_nearest = score_path_similarity(neighbour_col) == greatest(
            score_path_similarity("before"), score_path_similarity("after")
        )
        return arrow_udf(_align_lines, "array<int>")(
            "lines", when(is_nearest, col(f"{neighbour_col}.lines"))
        )

    alignments = array(align_with("before"), align_with("after"))
    return with_neighbours.select("document", alignments.alias("both")).select(
        "document", array_compact("both").alias("shared")
    )


def common_subsequence(own: Sequence[int], other: Sequence[int]) -> list[int]:
    """Return the indices in ``own`` of a longest common subsequence of ``own`` and ``other``."""
    common_lines = set(own) & set(other)
    positions = [position for position, line in enumerate(own) if line in common_lines]
    left = [own[position] for position in positions]
    right = [line for line in other if line in common_lines]
    return [positions[index] for index in _hirschberg_alignment(left, right, 0)]


def _hirschberg_alignment(
    left: list[int], right: list[int], offset: int
) -> Iterator[int]:
    """Yield the LCS indices in ``left``, shifted by ``offset``, using Hirschberg's (1975) linear-space algorithm."""
    if left == right:
        yield from range(offset, offset + len(left))
    elif len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        middle = len(left) // 2
        forward = _lcs_lengths(left[:middle], right)
        backward = _lcs_lengths(left[: middle - 1 : -1], right[::-1])
        split_index = int(np.argmax(forward + backward[::-1]))
        yield from _hirschberg_alignment(left[:middle], right[:split_index], offset)
        yield from _hirschberg_alignment(
            left[middle:], right[split_index:], offset + middle
        )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    columns = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (columns == line))
        )
    return lengths


def extract_main_lines(lines: list[Line], shared: list[set[int]]) -> list[Line]:
    """Return the main content lines, given the indices of the lines shared with each neighbouring page."""
    content = {
        index: line for index, line in enumerate(lines) if not line.place.furniture
    }
    content = content or {
        index: line for index, line in enumerate(lines) if line.place.marking == 2
    }
    non_template_lines = _remove_template_lines(content, shared)
    if max_marking := max(
        (line.place.marking for line in non_template_lines), default=0
    ):
        return [
            line for line in non_template_lines if line.place.marking == max_marking
        ]
    return _filter_to_main_container(
        [line for line in non_template_lines if not line.only_links]
    )


def _remove_template_lines(
    content: dict[int, Line], shared: list[set[int]]
) -> list[Line]:
    """Remove lines shared with neighbouring pages, except article text that happens to appear in both.

    A shared line is kept if it has the same DOM slot as page-specific text and is either inside article markup or
    absent from the other neighbour. Article headlines are also kept.
    """
    line_lengths = {index: len(line.text) for index, line in content.items()}
    article_indices = {
        index for index, line in content.items() if line.place.marking == 2
    }

    def is_same_article(indices: set[int]) -> bool:
        if article_indices:
            return article_indices <= indices
        return sum(
            line_lengths.get(index, 0) for index in indices
        ) > _SAME_ARTICLE_SHARE * sum(line_lengths.values())

    neighbours = [
        indices for indices in shared if indices and not is_same_article(indices)
    ]
    match_counts = Counter(index for indices in neighbours for index in indices)
    content_slots = {
        line.place.slot for index, line in content.items() if not match_counts[index]
    }
    if article_indices:
        content_slots.add(
            content[max(article_indices, key=line_lengths.get)].place.slot
        )

    def is_article_text(index: int, line: Line) -> bool:
        if line.place.marking == 2:
            return line.place.slot in content_slots or _is_headline(line)
        return line.place.slot in content_slots and match_counts[index] < len(
            neighbours
        )

    return [
        line
        for index, line in content.items()
        if not match_counts[index] or is_article_text(index, line)
    ]


def _filter_to_main_container(lines: list[Line]) -> list[Line]:
    """Keep headlines and the lines in the innermost container that holds most of the text."""
    sorted_lines = sorted(lines, key=lambda line: line.place.container)
    cumulative_lengths = list(accumulate(len(line.text) for line in sorted_lines))
    main_path = (
        sorted_lines[
            bisect_left(cumulative_lengths, cumulative_lengths[-1] / 2)
        ].place.container
        if lines
        else ""
    )
    while main_path:
        text_length = sum(
            len(line.text)
            for line in lines
            if line.place.container.startswith(main_path)
        )
        if text_length >= _MAIN_CONTAINER_SHARE * cumulative_lengths[-1]:
            break
        main_path = main_path[: main_path.rfind("/", 0, -1) + 1]
    return [
        line
        for line in lines
        if line.place.container.startswith(main_path) or _is_headline(line)
    ]


def _is_headline(line: Line) -> bool:
    return "/h1." in f"/{line.place.slot}"


def _hash_lines(pages: pa.Array) -> pa.Array:
    lines_by_page = (extract_visible_lines(html.as_py()) for html in pages)
    hashes = [
        [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        for lines in lines_by_page
    ]
    return pa.array(hashes, pa.list_(pa.int64()))


def _align_lines(own: pa.Array, other: pa.Array) -> pa.Array:
    pairs = zip(own.to_pylist(), other.to_pylist())
    return pa.array(
        [None if b is None else common_subsequence(a, b) for a, b in pairs],
        pa.list_(pa.int32()),
    )


def _compress_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [compress(html.as_py()) for html in pages.cast(pa.binary())], pa.binary()
    )


def _extract_main_text_batch(packed: pa.Array, shared: pa.Array) -> pa.Array:
    def extract_page(
        compressed_html: pa.Scalar, alignments: list[list[int]] | None
    ) -> dict:
        lines = extract_visible_lines(decompress(compressed_html.as_py()).decode())
        shared_indices = [*map(set, alignments or [])]
        text = " ".join(line.text for line in extract_main_lines(lines, shared_indices))
        return {
            "text": text,
            "n_lines": len(lines),
            "n_shared": len(set().union(*shared_indices)),
        }

    result_type = pa.struct(
        {"text": pa.string(), "n_lines": pa.int64(), "n_shared": pa.int64()}
    )
    return pa.array(
        map(extract_page, packed, shared.to_pylist()), result_type, size=len(packed)
    )
