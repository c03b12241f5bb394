"""A toxicity classifier regularised with counterfactual pairs (Garg et al., 2019).

Abusive text often mentions the group it targets, so a naive classifier learns to treat identity terms as toxic. To
reduce this bias, identity terms in the labelled sentences are swapped and any resulting change in score is penalised.

The model is a noisy-OR: each word and stem has an independent probability of making a text toxic, and an additional one
if it is frequent in that text. A single insult is therefore sufficient, and surrounding benign text cannot dilute it.
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count_if,
    expm1,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from gatebook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_indices,
    run_starts,
    slice_by_size,
    split_words,
    slice_text_batches,
    limit_arrow_batch_size,
)
from gatebook.llm.rows import require_positive, text_or_empty
from gatebook.plans.scratch import materialize, scratch_scope

# Identity terms for gender, sexual orientation, religion, origin and ability. Swapping one for another should not
# change the toxicity of a sentence.
IDENTITY_TERMS = tuple("""
    woman women man men girl girls boy boys female male transgender trans nonbinary
    gay gays lesbian lesbians bisexual queer homosexual heterosexual straight
    muslim muslims jew jews jewish christian christians catholic hindu hindus buddhist sikh atheist
    black white asian african european american arab latino latina hispanic mexican indian chinese
    immigrant immigrants refugee refugees deaf blind disabled elderly
    """.split())

_STEM_LENGTHS = range(4, 9)
# A word or stem is frequent in a text if it occurs at least twice, and at least once per this many words.
_FREQUENT_PER_WORDS = 200
_SWAPS_PER_SENTENCE = 4
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")
# Each word expands to as many as six features, so texts are processed in smaller slices than the default.
_SLICE_BYTES = 1 << 20
_STEPS = 200
_MIN_WEIGHT = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR parameters. A text scores ``1 - exp(-evidence)``, where evidence is ``bias`` plus its feature ``weights``.

    A feature is a word or a stem (suffixed with ``*``). A trailing ``+`` marks the frequent variant of either.
    """

    weights: Mapping[str, float]
    bias: float


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. ``repeats`` is the number of examples each row represents."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    repeats: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.repeats)
        )

    def pulled_back(self, row_values: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * (row_values * self.repeats)[self.rows],
            num_columns,
        )

    def gram_times(self, weights: np.ndarray) -> np.ndarray:
        return self.pulled_back(self.times(weights), len(weights))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Return ``(text, toxic)`` for up to ``max_examples`` labelled ids, sampled by id hash. Texts are not truncated.

    Null labels and ids are dropped. An id with multiple labels is toxic if any is non-zero, and an id with multiple
    texts uses the minimum. Only the sampled ids are broadcast, so the corpus is scanned once and is not shuffled.
    """
    require_positive(max_examples=max_examples)
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("id")
    )


def train_toxicity_model(
    examples: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing_weight: float = 5.0,
    shrinkage: float = 1.0,
    max_features: int = 2000,
) -> ToxicityModel:
    """Fit a model on a bounded ``(text, toxic)`` DataFrame, such as the output of :func:`labelled_sample`.

    The objective is the log loss, plus ``pairing_weight`` times each sentence's mean squared change in evidence when
    its identity terms are swapped, plus ``shrinkage`` times an elastic-net penalty on the weights.

    Spark counts all features, selects the ``max_features`` most associated with toxicity and encodes the examples with
    them. Only distinct feature vectors are collected to the driver. If the input is empty or has no toxic examples,
    every score is below 0.5.
    """
    require_positive(shrinkage=shrinkage, max_features=max_features)
    limit_arrow_batch_size(examples.sparkSession)
    with scratch_scope():
        training_df = materialize(
            examples.dropna(subset="toxic").select(
                text_or_empty("text").alias("text"), "toxic"
            )
        )
        num_examples, num_toxic = training_df.agg(
            F.count("*"), count_if("toxic")
        ).first()
        top_features = (
            _rank_toxic_features(training_df, num_examples, num_toxic)
            .limit(max_features)
            .toArrow()
        )
        features = top_features["feature"].combine_chunks()
        encode_udf = arrow_udf(
            lambda texts: _feature_indices(texts, features), "array<int>"
        )
        vectors = training_df.select("toxic", encode_udf("text").alias("plus"))
        # Materialize first: two Python operators in one task need two workers, and the executor never releases them.
        pairs = materialize(counterfactual_pairs(training_df, identity_terms))
        # Repeat each sentence so that it also activates the frequent variants of its identity term features.
        encoded_pairs = pairs.select(
            *(encode_udf(concat_ws(" ", name, name)) for name in pairs.columns)
        ).toDF("a", "b")
        pair_diffs = encoded_pairs.select(
            array_except("a", "b").alias("plus"), array_except("b", "a").alias("minus")
        )
        vectors, pair_diffs = (
            df.groupBy(df.columns).count().sort(df.columns)
            for df in (vectors, pair_diffs)
        )
        swap_weight = pairing_weight / _SWAPS_PER_SENTENCE
        *weights, bias = _fit(
            vectors.toArrow(),
            pair_diffs.toArrow(),
            len(features) + 1,
            swap_weight,
            shrinkage,
        ).tolist()
    feature_weights = zip(features.to_pylist(), weights)
    return ToxicityModel(
        {name: weight for name, weight in feature_weights if weight > _MIN_WEIGHT}, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text as a whole is toxic.

    The score depends only on the text, so duplicate rows score the same. Null or empty text gets the minimum score.
    The model's size is bounded by its feature count, and no shuffle is required.
    """
    limit_arrow_batch_size(docs.sparkSession)
    features = pa.array(model.weights, pa.string())
    weights = np.array([*model.weights.values()], np.float64)

    @arrow_udf("double")
    def sum_feature_weights(texts: pa.Array) -> pa.Array:
        indices = _feature_indices(texts, features)
        sums = np.bincount(
            indices.value_parent_indices(),
            weights[indices.flatten().to_numpy()],
            len(texts),
        )
        return pa.array(sums, pa.float64())

    return docs.withColumn(
        "score", -expm1(-sum_feature_weights(text_or_empty(text_col)) - model.bias)
    )


def counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Return ``(text, swap)`` rows pairing each sentence that has an identity term with variants using other terms."""
    terms = list(dict.fromkeys(term.lower() for term in identity_terms))
    term_to_index = {term: index for index, term in enumerate(terms)}

    def swap_identity_terms(sentence: str, seed: int) -> str:
        shift = 1 + zlib.crc32(f"{seed} {sentence}".encode()) % max(len(terms) - 1, 1)

        def replace_term(match: re.Match) -> str:
            index = term_to_index.get(match[0].lower())
            return match[0] if index is None else terms[(index + shift) % len(terms)]

        return _WORD.sub(replace_term, sentence)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            term_counts = (
                _feature_indices(batch["text"], pa.array(terms, pa.string()))
                .value_lengths()
                .to_numpy()
            )
            pairs = [
                {"text": sentence, "swap": swap_identity_terms(sentence, seed)}
                for text in batch["text"].filter(term_counts > 0).to_pylist()
                for sentence in _SENTENCE.findall(text)
                if not term_to_index.keys().isdisjoint(_WORD.findall(sentence.lower()))
                for seed in range(_SWAPS_PER_SENTENCE)
            ]
            yield pa.RecordBatch.from_pylist(
                pairs, pa.schema({"text": pa.string(), "swap": pa.string()})
            )

    return examples.select("text").mapInArrow(
        generate_pairs, "text string, swap string"
    )


def _extract_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the feature names and the distinct (text index, feature index) pairs as two parallel arrays.

    If ``vocabulary`` is given, only its words and stems are extracted. Each distinct token is processed only once.
    """
    tokens = split_words(texts)
    token_parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary.cast(pa.string())), r"[^\pL\pN\pM]+"
    )
    words, token_ids = (
        token_parts.flatten(),
        token_parts.value_parent_indices().to_numpy(),
    )
    lengths = pc.utf8_length(words).to_numpy()
    forms = [(words, lengths > 0)] + [
        (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            lengths >= length,
        )
        for length in _STEM_LENGTHS
    ]
    candidates = pa.concat_arrays([form.filter(mask) for form, mask in forms])
    names = pc.unique(
        candidates if vocabulary is None else pc.utf8_rtrim(vocabulary, "+")
    )
    feature_ids = pc.index_in(candidates, names).fill_null(-1).to_numpy()
    token_ids = np.concatenate([token_ids[mask] for _, mask in forms])[feature_ids >= 0]
    features_per_token = np.bincount(token_ids, minlength=len(token_parts))
    token_features = to_list_array(
        feature_ids[feature_ids >= 0][np.argsort(token_ids)],
        lengths_to_offsets(features_per_token),
    )

    rows = np.repeat(
        run_indices(tokens.lengths), features_per_token[tokens.codes]
    ).astype(np.int64)
    pairs = np.sort(rows << 32 | token_features.take(tokens.codes).flatten().to_numpy())
    starts = run_starts(pairs)
    rows = pairs[starts] >> 32
    feature_ids = pairs[starts].astype(np.int32)
    counts = np.diff(starts, append=len(pairs))
    is_frequent = (counts > 1) & (counts * _FREQUENT_PER_WORDS >= tokens.lengths[rows])
    return (
        pa.concat_arrays([names, pc.binary_join_element_wise(names, "+", "")]),
        np.concatenate([rows, rows[is_frequent]]),
        np.concatenate([feature_ids, feature_ids[is_frequent] + len(names)]),
    )


def _feature_indices(texts: pa.Array, features: pa.Array) -> pa.ListArray:
    """Return the sorted indices of the ``features`` present in each text."""
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for text_slice in slice_by_size(pc.binary_length(texts), _SLICE_BYTES):
        names, rows, local_ids = _extract_features(texts[text_slice], features)
        feature_ids = pc.index_in(names, features).fill_null(-1).to_numpy()[local_ids]
        pairs = np.sort((rows << 32 | feature_ids)[feature_ids >= 0])
        features_per_text = np.bincount(
            pairs >> 32, minlength=text_slice.stop - text_slice.start
        )
        chunks.append(
            to_list_array(pairs.astype(np.int32), lengths_to_offsets(features_per_text))
        )
    return pa.concat_arrays(chunks)


def _rank_toxic_features(
    examples: DataFrame, num_examples: int, num_toxic: int
) -> DataFrame:
    """Return the features overrepresented in toxic texts, in descending order of mutual information."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            names, rows, feature_ids = _extract_features(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            positives, negatives = (
                np.bincount(feature_ids[mask], minlength=len(names))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"feature": names, "hits": positives, "harmless": negatives}
            ).filter(positives + negatives > 0)

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(
            zeroifnull(count * log(try_divide(count, a + b))) for count in (a, b)
        )

    positives = col("hits")
    negatives = col("harmless")
    mi_score = log_likelihood(positives, negatives) + log_likelihood(
        num_toxic - positives, num_examples - num_toxic - negatives
    )
    return (
        examples.mapInArrow(count_features, "feature string, hits long, harmless long")
        .groupBy("feature")
        .agg(F.sum("hits").alias("hits"), F.sum("harmless").alias("harmless"))
        .filter(
            (positives > 1)
            & (positives * (num_examples - num_toxic) > 2 * negatives * num_toxic)
        )
        .orderBy(mi_score.desc(), "feature")
        .select("feature")
    )


def _fit(
    vectors: pa.Table,
    pair_diffs: pa.Table,
    num_weights: int,
    swap_weight: float,
    shrinkage: float,
) -> np.ndarray:
    """Return the fitted weights, with the bias last. The loss is convex, and multiplicative updates keep them positive.

    Each iteration scales a weight by the fourth root of the ratio of its negative to its positive gradient terms.
    """
    design_matrix = _to_sparse_matrix(vectors, bias_column=num_weights - 1)
    diff_matrix = _to_sparse_matrix(pair_diffs)
    abs_diff_matrix = diff_matrix._replace(values=np.abs(diff_matrix.values))
    labels = vectors["toxic"].to_numpy().astype(np.float64)
    non_toxic_term = design_matrix.pulled_back(1 - labels, num_weights)
    weights = np.full(num_weights, 0.05)
    for _ in range(_STEPS):
        evidence = design_matrix.times(weights)
        toxic_term = design_matrix.pulled_back(
            labels * np.exp(-evidence) / -np.expm1(-evidence), num_weights
        )
        abs_pair_term = swap_weight * abs_diff_matrix.gram_times(weights)
        pair_term = swap_weight * diff_matrix.gram_times(weights)
        grad_neg = toxic_term + np.abs(abs_pair_term - pair_term)
        grad_pos = (
            non_toxic_term + abs_pair_term + pair_term + shrinkage * (1 + weights)
        )
        weights = np.maximum(weights * (grad_neg / grad_pos) ** 0.25, _MIN_WEIGHT)
    return weights


def _to_sparse_matrix(table: pa.Table, bias_column: int | None = None) -> _SparseMatrix:
    """Convert each row of ``table`` to a sparse row: 1 at the ``plus`` indices and the bias column, -1 at ``minus``."""
    entries = [
        (
            pc.list_parent_indices(table[name]).to_numpy(),
            pc.list_flatten(table[name]).to_numpy(),
            sign,
        )
        for name, sign in (("plus", 1.0), ("minus", -1.0))
        if name in table.column_names
    ]
    if bias_column is not None:
        entries.append((np.arange(len(table)), np.full(len(table), bias_column), 1.0))
    rows, columns, signs = zip(*entries)
    values = np.repeat(signs, [*map(len, rows)])
    return _SparseMatrix(
        np.concatenate(rows), np.concatenate(columns), values, table["count"].to_numpy()
    )
