"""Mix sources to target weights by Sainte-Lague apportionment of fixed-size blocks. No Python code runs on executors.

Each source is hash-partitioned into shards, and each shard's documents are concatenated in a seeded order and treated
as a circular sequence of words. Blocks are apportioned to sources, then to each source's shards. A shard fills its
quota with consecutive blocks from a seeded offset, wrapping around as needed. As a result, sample counts for documents
in the same shard differ by at most one, and at most two of its documents are partially sampled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gatebook.llm.rows import (
    WORD_PATTERN,
    join_results,
    document_key,
    require_positive,
    text_or_empty,
    unique_column_name,
)
from gatebook.plans.joins import lookup_join
from gatebook.plans.ordered import running_count, running_sum, prefix_scan
from gatebook.plans.scratch import materialize, materialize_result


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix. Sizes are measured in whitespace-separated words.

    ``weights`` maps sources to weights; missing sources default to 0. A sequence is cycled over the sources in code
    point order, nulls last. A total of ``budget`` times the corpus size is allocated by weight. Each source is capped
    at ``max_epochs`` times its own size, and any excess is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 32
    shard_words: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        require_positive(
            budget=self.budget,
            max_epochs=self.max_epochs,
            block_words=self.block_words,
            shard_words=self.shard_words,
        )
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0:
            raise ValueError("give at least one weight, and no negative one")


def plan_mix(
    docs: DataFrame,
    recipe: Recipe,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the word ranges to sample from each document.

    Adds ``size``, ``source_size``, the source's ``target``, ``takes`` (one ``[start, end)`` word range per sample of
    the document) and ``taken`` (total words sampled). Each source's total is within about one block per shard of its
    target. The result depends only on the rows and the recipe, regardless of row order or partitioning.

    Null is treated as a regular source. Text with no words has size 0 and is never sampled. Duplicate rows each count
    towards the totals and are assigned the same ranges.
    """
    source = struct(
        col(source_col).isNull().alias("unnamed"), col(source_col).alias("name")
    )
    key = struct(source.alias("source"), document_key(id_col, text_col).alias("key"))
    word_count = regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")
    row_counts = docs.groupBy(key.alias("document"), word_count.alias("size")).agg(
        count("*").alias("rows")
    )

    def build_plan() -> DataFrame:
        total_words = col("size") * col("rows")
        doc_sizes = materialize(
            row_counts.withColumns(
                {"source": col("document.source"), "words": total_words}
            )
        )
        source_quotas = materialize(_source_quotas(doc_sizes, recipe))
        n_shards = greatest(ceil(col("source_size") / recipe.shard_words), lit(1))
        shard_id = pmod(_seeded_hash(recipe, "shard", "document"), n_shards)
        sharded_docs = materialize(
            lookup_join(doc_sizes, source_quotas, "source").withColumn(
                "shard", shard_id
            )
        )
        return _select_blocks(
            sharded_docs, materialize(_shard_quotas(sharded_docs)), recipe
        )

    return join_results(docs, key, materialize_result(docs.sparkSession, build_plan))


def apply_mix(mix_plan: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode the output of :func:`plan_mix` into one row per sampled range, slicing the text for partial ranges."""
    span_col = unique_column_name(mix_plan, "_take")
    start = col(span_col)["start"]
    length = col(span_col)["end"] - col(span_col)["start"]
    words_with_whitespace = regexp_extract_all(
        text_col, lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
    )
    partial_text = array_join(
        F.slice(words_with_whitespace, (start + 1).cast("int"), length.cast("int")), ""
    )
    text = when(length == col("size"), col(text_col)).otherwise(partial_text)
    return (
        mix_plan.withColumn(span_col, explode("takes"))
        .withColumn(text_col, text)
        .drop(span_col, "takes")
    )


def sainte_lague(
    parties: DataFrame, house: str, party: str, votes: str, seats: str
) -> DataFrame:
    """Add ``quota`` by apportioning ``seats`` within each ``house`` to the highest quotients ``votes / (2 * won + 1)``.

    Ties are broken by lowest ``party``. Rounding changes a party's allocation by at most half a seat, which bounds the
    last winning quotient. Most seats can therefore be assigned directly, and only a few quotients per party need
    ranking, regardless of the seat count.
    """
    totals = parties.groupBy(house).agg(
        F.sum(votes).alias("_votes"), count("*").alias("_parties")
    )
    vote_share = zeroifnull(try_divide(votes, "_votes"))
    seat_bounds = {
        "_certain": greatest(
            floor(vote_share * (col(seats) - col("_parties") / 2)), lit(0)
        ),
        "_possible": ceil(vote_share * (col(seats) + col("_parties") / 2)),
    }
    with_bounds = materialize(
        lookup_join(parties, totals, house).withColumns(seat_bounds)
    )
    quotients = (
        with_bounds.filter(col(votes) > 0)
        .withColumn("_won", explode(sequence("_certain", "_possible")))
        .select(
            house,
            party,
            "_won",
            (-col(votes) / (2 * col("_won") + 1)).alias("_weakness"),
        )
    )
    ranked = prefix_scan(
        quotients, [house], ["_weakness", party, "_won"], _rank=running_count()
    )
    remaining_seats = with_bounds.groupBy(house).agg(
        (F.max(seats) - F.sum("_certain")).alias("_open")
    )
    n_extra_seats = count_if(col("_rank") <= col("_open"))
    extra_seats = (
        lookup_join(ranked, remaining_seats, house)
        .groupBy(house, party)
        .agg(n_extra_seats.alias("_wins"))
    )
    quota = col("_certain") + zeroifnull("_wins")
    return lookup_join(with_bounds, extra_seats, [house, party]).select(
        *parties.columns, quota.alias("quota")
    )


def _source_quotas(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Apportion blocks to sources, returning ``(source, source_size, target, blocks)``."""
    totals = materialize(
        doc_sizes.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .select("*", "source.*")
    )
    numbered = prefix_scan(totals, [], ["unnamed", "name"], number=running_count())
    max_words = col("source_size") * recipe.max_epochs
    weighted = numbered.withColumns(
        {"weight": _source_weight(recipe.weights), "ceiling": max_words}
    )
    # Materialize the constant join key, since Spark would plan a join on a literal as a nested loop join.
    sources = materialize(weighted.withColumn("mix", lit(0)))
    words_per_weight, total_words = _water_level(sources, recipe.budget)
    target = when(
        col("weight") > 0, least(col("weight") * words_per_weight, "ceiling")
    ).otherwise(0.0)
    source_targets = sources.withColumns(
        {"target": target, "all": lit(round(total_words / recipe.block_words))}
    )
    apportioned = sainte_lague(
        source_targets, house="mix", party="number", votes="target", seats="all"
    )
    return apportioned.select(
        "source", "source_size", "target", col("quota").alias("blocks")
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return get(
        lit([float(weight) for weight in weights]),
        ((col("number") - 1) % len(weights)).cast("int"),
    )


def _water_level(sources: DataFrame, budget: float) -> tuple[float, float]:
    """Use water-filling to compute the words per unit of weight for uncapped sources, and the total words allocated."""
    target_words = budget * sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    weighted = sources.filter(col("weight") > 0)
    level = 0.0
    while True:
        is_capped = col("ceiling") <= col("weight") * level
        capped_words, uncapped_weight = weighted.agg(
            zeroifnull(F.sum(when(is_capped, col("ceiling")))),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))).cast(
                "double"
            ),
        ).first()
        if not uncapped_weight:
            return float("inf"), capped_words
        next_level = (target_words - capped_words) / uncapped_weight
        if next_level <= level:
            return level, target_words
        level = next_level


def _shard_quotas(sharded_docs: DataFrame) -> DataFrame:
    """Return ``(source, shard, ring, quota)``: each shard's word count (``ring``) and share of its source's blocks."""
    shard_sizes = sharded_docs.groupBy("source", "blocks", "shard").agg(
        F.sum("words").alias("ring")
    )
    return sainte_lague(
        shard_sizes, house="source", party="shard", votes="ring", seats="blocks"
    ).drop("blocks")


def _select_blocks(
    sharded_docs: DataFrame, quotas: DataFrame, recipe: Recipe
) -> DataFrame:
    """Split each shard's quota into full epochs and one partial epoch, and map them to per-document word ranges."""
    with_sort_keys = sharded_docs.withColumns(
        {name: _seeded_hash(recipe, name, "document") for name in ("place", "tie")}
    )
    with_offsets = prefix_scan(
        with_sort_keys,
        ["source", "shard"],
        ["place", "tie"],
        through=running_sum(col("words")),
    )

    shard_size = greatest("ring", lit(1))
    word_quota = least(
        col("quota") * recipe.block_words, col("ring") * recipe.max_epochs
    )
    first_block = pmod(
        _seeded_hash(recipe, "block", "source", "shard"),
        ceil(shard_size / recipe.block_words),
    )
    start_offset = first_block * recipe.block_words

    def to_doc_offset(shard_offset: Column) -> Column:
        clamped_offset = least(
            greatest(shard_offset - (col("through") - col("words")), lit(0)), "words"
        )
        return floor(clamped_offset / col("rows"))

    def to_doc_range(start: Column, length: Column) -> Column:
        return struct(
            to_doc_offset(start).alias("start"),
            to_doc_offset(start + length).alias("end"),
        )

    full_epochs = array_repeat(
        to_doc_range(lit(0), shard_size), floor(word_quota / shard_size).cast("int")
    )
    partial_epoch = array(
        to_doc_range(start_offset - shard_size, word_quota % shard_size),
        to_doc_range(start_offset, word_quota % shard_size),
    )
    sampled_ranges = F.filter(
        concat(full_epochs, partial_epoch), lambda span: span["start"] < span["end"]
    )
    sampled_words = aggregate(
        "takes",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        lookup_join(with_offsets, quotas, ["source", "shard"])
        .select(
            "document", "size", "source_size", "target", sampled_ranges.alias("takes")
        )
        .withColumn("taken", sampled_words)
    )


def _seeded_hash(recipe: Recipe, salt: str, *columns: str) -> Column:
    return xxhash64(lit(recipe.seed), lit(salt), *columns)
