"""A toxicity classifier with counterfactual pairing (after Garg et al. 2019).

Abuse often names its target, so a naive classifier learns that mentioning a group is toxic. To counter this,
identity terms in labelled sentences are swapped and the loss penalises the squared change in score. Identity
terms then cannot predict the label, and the weight shifts to the abusive words.

The model is a noisy OR over the words and word stems in a text: its score is ``1 - exp(-sum of weights)``.
Weights are non-negative, so one clearly abusive word can be decisive and no amount of benign text dilutes it. A stem
that occasionally appears in benign texts can be weighted by density instead of presence. Spark extracts the features
and aggregates the examples into pattern counts, and only that small optimisation problem is solved on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    lag,
    lit,
    log,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from starloom.llm.counterfactuals import IdentitySwapper
from starloom.llm.documents import doc_id, text_or_empty
from starloom.llm.hashing import Words, mix64
from starloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    batch_by_size,
    to_list_array,
    map_batches,
    prepare_workers,
    slice_by_text_bytes,
)
from starloom.storage.scratch import Scratch

STEM_LENGTHS = (5, 7)

# A stem is dense if there is at least one distinct word with that stem per DENSITY_WORDS words, measured either
# over the whole text (counting repeated passages once) or over any sliding window.
DENSITY_WORDS = 150
WINDOW_WORDS = 4 * DENSITY_WORDS

# A feature is the hash of a word or stem. This bit is set for density features and clear for presence features.
_DENSITY_FLAG = 1

# A feature is selected if a G-test of its association with the label gives p < 0.001.
_G_TEST_CRITICAL_VALUE = 10.83

# A feature seen in this many toxic texts per clean text is also added, on its own, as a down-weighted toxic example.
_STRONG_FEATURE_ODDS = 5
_SINGLETON_PATTERN_WEIGHT = 0.25

# Texts are near-duplicates if their MinHash signatures over word shingles match in at least one LSH band.
_SHINGLE_WORDS = 3
_NUM_BANDS = 8
_HASHES_PER_BAND = 6

# Sample weights are rounded to multiples of this, so their sums are exact regardless of summation order.
_SAMPLE_WEIGHT_STEP = 2.0**-30

_MAX_SWEEPS = 50
_TOLERANCE = 5e-3
_MIN_BACKGROUND = 1e-4
_PATTERN_SCHEMA = pa.schema(
    {"features": pa.list_(pa.int32()), "texts": pa.float64(), "toxic": pa.float64()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_documents: Maximum number of labelled documents to train on. Those with the lowest id hashes are used.
        pairing: Penalty on the squared change in summed weights under an identity swap. 0 disables it.
        sparsity: L1 penalty for a barely significant feature. It scales inversely with the squared G statistic.
    """

    max_documents: int = 50_000
    pairing: float = 10.0
    sparsity: float = 8.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features, their weights, and the bias term (``background``) applied to every text."""

    features: np.ndarray
    weights: np.ndarray
    background: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices = _match_features(texts, self.features)
        return -np.expm1(
            -self.background
            - np.bincount(text_indices, self.weights[feature_indices], len(texts))
        )

    def score_column(self, spark: SparkSession) -> Column:
        """Return a column expression that scores each row's ``text``."""
        prepare_workers(spark)

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            slices = slice_by_text_bytes(pa.table({"text": texts}).to_batches())
            return pa.array(
                np.concatenate([[], *(self.scores(batch["text"]) for batch in slices)])
            )

        return toxicity(text_or_empty())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    swapper: IdentitySwapper = IdentitySwapper(),
) -> ToxicityModel:
    """Train the classifier on the full text of the documents that ``labels`` marks as ``toxic`` 1 or 0.

    Labels with a null id or value, or with no matching document, are ignored. An id with several labels is toxic if
    any of them is, and an id with several texts uses the last in sort order. Exact duplicates count once, and
    near-duplicates with the same label share one unit of sample weight. All significant features are fitted, with
    no cap on their number. Other columns are ignored. With no toxic examples, every text scores close to 0.
    """
    valid_labels = labels.select(doc_id(), col("toxic").cast("boolean")).dropna()
    ranked_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    labelled_docs = docs.select(doc_id(), text_or_empty()).join(
        broadcast(ranked_labels.limit(config.max_documents)), "doc_id"
    )
    texts = (
        labelled_docs.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    with Scratch(docs.sparkSession) as scratch:
        texts_with_ids, _ = scratch.save(
            texts.withColumn("example", monotonically_increasing_id())
        )
        bands, _ = scratch.save(_compute_minhash_bands(texts_with_ids))
        sample_weights, stats = scratch.save(
            _compute_sample_weights(bands),
            toxic=_weighted_count(col("toxic")),
            total=_weighted_count(lit(True)),
        )
        examples = texts_with_ids.join(
            broadcast(sample_weights.drop("toxic")), "example"
        )
        feature_stats = _select_features(examples, stats["toxic"], stats["total"])
        features = feature_stats["feature"].to_numpy()
        patterns = pa.concat_tables(
            [
                _aggregate_feature_patterns(examples, features),
                _build_singleton_patterns(feature_stats),
            ]
        )
        counterfactuals = _build_counterfactual_patterns(
            examples.filter(lit(config.pairing > 0)), features, swapper
        )
    l1_penalties = (
        config.sparsity
        * (_G_TEST_CRITICAL_VALUE / feature_stats["evidence"].to_numpy()) ** 2
    )
    return ToxicityModel(
        features, *_fit_weights(patterns, counterfactuals, l1_penalties, config.pairing)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full text, from 0 to 1.

    A null or empty text scores the same as any text with no toxic features. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    return docs.select(doc_id(), model.score_column(docs.sparkSession).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, with all their columns. Requires no shuffle."""
    return docs.filter(model.score_column(docs.sparkSession) < threshold)


def _hash_shingles(words: Words) -> np.ndarray:
    """Hash the shingle starting at each word. Shingles at the end of a text wrap around to its start."""
    word_counts = np.bincount(words.owners)
    next_indices = np.arange(1, len(words.owners) + 1)
    end_offsets = np.cumsum(word_counts)[word_counts > 0]
    next_indices[end_offsets - 1] -= word_counts[word_counts > 0]
    shingle_hashes = word_hashes = words.hashes()
    for _ in range(_SHINGLE_WORDS - 1):
        shingle_hashes = word_hashes + mix64(shingle_hashes[next_indices])
    return shingle_hashes


def _compute_minhash_bands(examples: DataFrame) -> DataFrame:
    """Return one row per example and MinHash ``band`` (Broder 1997). Texts with no words collide in every band."""
    multipliers = mix64(
        np.arange(1, _NUM_BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def hash_bands(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            words = Words.of(batch["text"])
            shingles, (nonempty_rows, start_offsets) = _hash_shingles(words), np.unique(
                words.owners, return_index=True
            )
            signatures = np.zeros((len(batch), len(multipliers)), np.uint64)
            signatures[nonempty_rows] = np.column_stack(
                [
                    np.minimum.reduceat(shingles * multiplier, start_offsets)
                    for multiplier in multipliers
                ]
            )
            band_keys = (
                mix64(signatures)
                .reshape(-1, _HASHES_PER_BAND)
                .sum(axis=1)
                .view(np.int64)
            )
            bands = to_list_array(band_keys, np.full(len(batch), _NUM_BANDS))
            yield {"example": batch["example"], "toxic": batch["toxic"], "bands": bands}

    hashed = map_batches(
        examples, hash_bands, "example long, toxic boolean, bands array<long>"
    )
    return hashed.select("example", "toxic", explode("bands").alias("band"))


def _compute_sample_weights(bands: DataFrame) -> DataFrame:
    """Compute each example's sample weight (``share``): 1 / the size of its largest same-label LSH bucket.

    At full weight, the near-duplicates of one toxic text would make all of its ordinary words look abusive.
    """
    bucket_sizes = (
        bands.groupBy("toxic", "band")
        .agg(count_distinct("example").alias("texts"))
        .filter("texts > 1")
    )
    bands_with_sizes = bands.join(broadcast(bucket_sizes), ["toxic", "band"], "left")
    sample_weight = (
        F.round(1 / coalesce(F.max("texts"), lit(1)) / _SAMPLE_WEIGHT_STEP)
        * _SAMPLE_WEIGHT_STEP
    )
    return bands_with_sizes.groupBy("example", "toxic").agg(
        sample_weight.alias("share")
    )


def _weighted_count(condition: Column) -> Column:
    """Sum the sample weights of the examples that satisfy ``condition``."""
    return coalesce(F.sum(when(condition, col("share"))), lit(0.0))


def _extract_features(
    texts: pa.Array, stems: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature hash) pairs, restricted to ``stems`` if given.

    The full word is treated as an additional stem.
    """
    words = Words.of(texts)
    hashes = (
        np.stack([words.hashes(length) for length in (None, *STEM_LENGTHS)]).view(
            np.int64
        )
        & ~_DENSITY_FLAG
    )
    positions = np.arange(len(words.owners))
    text_col, word_col, position_col = (
        np.tile(column, len(hashes)) for column in (words.owners, hashes[0], positions)
    )
    occurrences = pa.table(
        {
            "owner": text_col,
            "word": word_col,
            "place": position_col,
            "stem": hashes.ravel(),
        }
    )
    if stems is not None:
        occurrences = occurrences.filter(pc.is_in(occurrences["stem"], pa.array(stems)))
    counts = occurrences.group_by(["owner", "stem"], use_threads=False).aggregate(
        [("word", "count_distinct")]
    )
    text_indices, stem_hashes, distinct_counts = (
        counts[name].to_numpy() for name in ("owner", "stem", "word_count_distinct")
    )
    is_dense = (
        distinct_counts * DENSITY_WORDS >= _count_distinct_shingles(words)[text_indices]
    )
    candidates = np.flatnonzero(
        ~is_dense & (distinct_counts * DENSITY_WORDS >= WINDOW_WORDS)
    )
    if len(candidates):
        pairs = pa.table(
            {
                "owner": text_indices[candidates],
                "stem": stem_hashes[candidates],
                "pair": candidates,
            }
        )
        occurrences = occurrences.filter(pc.is_in(occurrences["stem"], pairs["stem"]))
        occurrences = occurrences.join(
            pairs, ["owner", "stem"], join_type="inner", use_threads=False
        )
        is_dense |= (
            _max_distinct_words_per_window(occurrences, len(is_dense)) * DENSITY_WORDS
            >= WINDOW_WORDS
        )
    return np.concatenate([text_indices, text_indices[is_dense]]), np.concatenate(
        [stem_hashes, stem_hashes[is_dense] | _DENSITY_FLAG]
    )


def _count_distinct_shingles(words: Words) -> np.ndarray:
    """Count the distinct shingles in each text. Repeating a text does not change its count."""
    shingles = pa.table({"owner": words.owners, "run": _hash_shingles(words)})
    return np.bincount(
        shingles.group_by(["owner", "run"], use_threads=False)
        .aggregate([])["owner"]
        .to_numpy()
    )


def _max_distinct_words_per_window(occurrences: pa.Table, num_pairs: int) -> np.ndarray:
    """Return the maximum number of distinct words in any sliding window, for each (text, stem) ``pair``."""
    ordered = occurrences.sort_by(
        [(name, "ascending") for name in ("pair", "word", "place")]
    )
    pair_ids, word_hashes, positions = (
        ordered[name].to_numpy() for name in ("pair", "word", "place")
    )
    # An occurrence counts until it leaves the window, but only after the word's previous occurrence has left.
    starts = positions.copy()
    ends = positions + WINDOW_WORDS
    repeats = (
        np.flatnonzero(
            (pair_ids[1:] == pair_ids[:-1]) & (word_hashes[1:] == word_hashes[:-1])
        )
        + 1
    )
    starts[repeats] = np.maximum(positions[repeats], ends[repeats - 1])
    event_pair_ids = np.tile(pair_ids, 2)
    deltas = np.repeat([-1, 1], len(pair_ids))
    order = np.lexsort((deltas, np.concatenate([ends, starts]), event_pair_ids))
    max_counts = np.zeros(num_pairs, np.int64)
    np.maximum.at(max_counts, event_pair_ids[order], np.cumsum(deltas[order]))
    return max_counts


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs for the features present in each text."""
    text_indices, feature_hashes = _extract_features(texts, features & ~_DENSITY_FLAG)
    feature_indices = (
        pc.index_in(feature_hashes, pa.array(features)).fill_null(-1).to_numpy()
    )
    is_match = feature_indices >= 0
    stride = len(features) + 1
    return np.divmod(
        np.sort(text_indices[is_match] * stride + feature_indices[is_match]), stride
    )


def _build_feature_lists(texts: pa.Array, features: np.ndarray) -> pa.ListArray:
    text_indices, feature_indices = _match_features(texts, features)
    return to_list_array(
        feature_indices.astype(np.int32),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _select_features(
    examples: DataFrame, toxic_weight: float, total_weight: float
) -> pa.Table:
    """Return all features that are significantly more common in toxic texts, with their counts and G statistics.

    A stem's density feature is kept only if it is more informative than its presence feature. Otherwise, padding
    a text would lower the score of clear abuse.
    """

    def explode_features(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            text_indices, feature_hashes = _extract_features(batch["text"])
            yield {
                "toxic": batch["toxic"].take(text_indices),
                "share": batch["share"].take(text_indices),
                "feature": feature_hashes,
            }

    def sum_xlogx(*counts: Column) -> Column:
        return sum(
            count * log(greatest(count, lit(_SAMPLE_WEIGHT_STEP))) for count in counts
        )

    # The four cells of the contingency table of feature presence against the toxic label.
    true_pos = col("in_toxic")
    false_pos = col("in_clean")
    false_neg = toxic_weight - true_pos
    true_neg = total_weight - toxic_weight - false_pos
    marginal_term = sum_xlogx(
        true_pos + false_pos,
        false_neg + true_neg,
        true_pos + false_neg,
        false_pos + true_neg,
    )
    g_statistic = 2 * (
        sum_xlogx(true_pos, false_pos, false_neg, true_neg, lit(total_weight))
        - marginal_term
    )
    presence_first_window = Window.partitionBy(
        col("feature").bitwiseOR(_DENSITY_FLAG)
    ).orderBy("feature")
    return (
        map_batches(
            examples, explode_features, "toxic boolean, share double, feature long"
        )
        .groupBy("feature")
        .agg(
            _weighted_count(col("toxic")).alias("in_toxic"),
            _weighted_count(~col("toxic")).alias("in_clean"),
        )
        .withColumn("evidence", g_statistic)
        .filter(
            (true_pos * true_neg > false_pos * false_neg)
            & (col("evidence") >= _G_TEST_CRITICAL_VALUE)
        )
        .withColumn("to_beat", lag("evidence", default=0.0).over(presence_first_window))
        .filter("evidence > to_beat")
        .toArrow()
        .sort_by([("evidence", "descending"), ("feature", "ascending")])
    )


def _aggregate_feature_patterns(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Return each distinct feature set with its weighted counts of all ``texts`` and of ``toxic`` texts."""

    def featurize(batches: Batches) -> Iterator[Columns]:
        for batch in slice_by_text_bytes(batches):
            yield {
                "toxic": batch["toxic"],
                "share": batch["share"],
                "features": _build_feature_lists(batch["text"], features),
            }

    featurized = map_batches(
        examples, featurize, "toxic boolean, share double, features array<int>"
    )
    counts = featurized.groupBy("features").agg(
        F.sum("share").alias("texts"), _weighted_count(col("toxic")).alias("toxic")
    )
    return counts.toArrow().cast(_PATTERN_SCHEMA)


def _build_singleton_patterns(feature_stats: pa.Table) -> pa.Table:
    """Build single-feature patterns for strong features. Insults co-occur, so a few would otherwise absorb all the weight."""
    toxic_counts = feature_stats["in_toxic"].to_numpy()
    clean_counts = feature_stats["in_clean"].to_numpy()
    sample_weights = _SINGLETON_PATTERN_WEIGHT * (
        toxic_counts >= _STRONG_FEATURE_ODDS * (clean_counts + 1)
    )
    singletons = [[index] for index in range(len(feature_stats))]
    return pa.table(
        {"features": singletons, "texts": sample_weights, "toxic": sample_weights},
        _PATTERN_SCHEMA,
    )


def _build_counterfactual_patterns(
    examples: DataFrame, features: np.ndarray, swapper: IdentitySwapper
) -> pa.Table:
    """Group identity swaps by the features a sentence ``lost`` and ``gained``, with a weighted ``count`` for each."""

    def featurize_swaps(batches: Batches) -> Iterator[Columns]:
        weighted_texts = (
            row
            for batch in batches
            for row in zip(batch["text"], batch["share"].to_pylist())
        )
        pairs = (
            (*pair, weight)
            for text, weight in weighted_texts
            for pair in swapper.pairs(text.as_py())
        )
        for pair_batch in batch_by_size(pairs, lambda pair: len(pair[0]), SLICE_BYTES):
            *sentence_columns, sample_weights = zip(*pair_batch)
            before, after = (
                _build_feature_lists(pa.array(sentences), features)
                for sentences in sentence_columns
            )
            yield {"before": before, "after": after, "share": sample_weights}

    identity_examples = examples.filter(col("text").rlike(swapper.pattern))
    swapped = map_batches(
        identity_examples,
        featurize_swaps,
        "before array<int>, after array<int>, share double",
    )
    lost = array_except("before", "after")
    gained = array_except("after", "before")
    return (
        swapped.groupBy(lost.alias("lost"), gained.alias("gained"))
        .agg(F.sum("share").alias("count"))
        .toArrow()
    )


def _index_rows_by_feature(
    feature_lists: pa.ChunkedArray, num_features: int
) -> list[np.ndarray]:
    feature_indices = pc.list_flatten(feature_lists).to_numpy()
    row_indices = pc.list_parent_indices(feature_lists.combine_chunks()).to_numpy()
    order = np.argsort(feature_indices, kind="stable")
    return np.split(
        row_indices[order],
        np.searchsorted(feature_indices[order], np.arange(1, num_features)),
    )


def _fit_weights(
    patterns: pa.Table,
    counterfactuals: pa.Table,
    l1_penalties: np.ndarray,
    pairing_penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise the convex objective ``log loss + l1_penalties @ weights + pairing_penalty * sum(swap_deltas ** 2)``.

    Uses coordinate descent with Newton steps. The bias (``background``) is fitted as a feature present in every text.
    """
    toxic_counts = patterns["toxic"].to_numpy()
    clean_counts = patterns["texts"].to_numpy() - toxic_counts
    swap_coeffs = 2 * pairing_penalty * counterfactuals["count"].to_numpy()
    list_columns = (
        patterns["features"],
        counterfactuals["lost"],
        counterfactuals["gained"],
    )
    coordinates = list(
        zip(
            l1_penalties,
            *(
                _index_rows_by_feature(column, len(l1_penalties))
                for column in list_columns
            ),
        )
    )
    coordinates.append((1.0, np.arange(len(patterns)), np.arange(0), np.arange(0)))
    weights = np.zeros(len(coordinates))
    swap_deltas = np.zeros(len(counterfactuals))
    weights[-1] = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum() + 1)
    weight_sums = np.full(len(patterns), weights[-1] + _MIN_BACKGROUND)

    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for index, (l1_penalty, rows, lost_rows, gained_rows) in enumerate(coordinates):
            odds_against = 1 / np.expm1(np.minimum(weight_sums[rows], 50))
            pairing_gradient = (
                swap_coeffs[lost_rows] @ swap_deltas[lost_rows]
                - swap_coeffs[gained_rows] @ swap_deltas[gained_rows]
            )
            gradient = (
                clean_counts[rows].sum()
                - toxic_counts[rows] @ odds_against
                + l1_penalty
                + pairing_gradient
            )
            hessian = (
                toxic_counts[rows] @ (odds_against + odds_against**2)
                + swap_coeffs[lost_rows].sum()
                + swap_coeffs[gained_rows].sum()
            )
            # The loss is steep near zero, so clip the step to at most halve the weight.
            step = max(-weights[index] / 2, min(1.0, -gradient / (hessian + 1e-9)))
            weights[index] += step
            weight_sums[rows] += step
            swap_deltas[lost_rows] += step
            swap_deltas[gained_rows] -= step
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return (
        np.where(weights > 2 * _TOLERANCE, weights, 0)[:-1],
        weights[-1] + _MIN_BACKGROUND,
    )
