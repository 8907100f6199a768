"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share the same probes and are
interleaved, with one bit per language in each cell, so ANDing an n-gram's cells yields a bitmask of all
languages that contain it. A text's hits are counted per language and corrected for expected false positives,
and the language with the most hits is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    shiftright,
)

from starloom.llm.documents import doc_id, text_or_empty
from starloom.llm.hashing import KarpRabin, count_set_bits, normalize_code_points
from starloom.llm.tasks import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    slice_by_text_bytes,
)
from starloom.storage.scratch import Scratch

UNDETERMINED_LANGUAGE = "und"

# The model has 2 ** CELL_BITS cells with one bit per language: 1 MB for eight languages, and 64 MB at most.
CELL_BITS = 20
NUM_PROBES = 3
MAX_LANGUAGES = 512

_MAX_COUNTS_IN_MEMORY = 1 << 21


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for all languages in a model.

    Attributes:
        languages: Language labels, in descending order of training data size.
        cells: One row of bytes per cell, holding a bitmask of the languages whose filter has that bit set.
        error_rates: False positive rate of each language's filter.
        orders: N-gram lengths.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    error_rates: np.ndarray
    orders: tuple[int, ...]

    def corrected_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated true hit count per text and language, and whether each text contains a letter."""
        ngrams, text_indices, has_letters = _hash_ngrams(texts, self.orders)
        masks = np.full((len(ngrams), self.cells.shape[1]), 255, np.uint8)
        for probe in range(NUM_PROBES):
            masks &= self.cells.take(
                (ngrams >> (probe * CELL_BITS)) & (len(self.cells) - 1), axis=0
            )
        hits = count_set_bits(text_indices, masks, len(texts))[:, : len(self.languages)]
        expected_false_positives = (
            np.bincount(text_indices, minlength=len(texts))[:, None] * self.error_rates
        )
        return (
            np.maximum(hits - expected_false_positives, 0) / (1 - self.error_rates),
            has_letters,
        )


def train_language_model(
    docs: DataFrame,
    orders: Sequence[int] = (4,),
    min_frequency: float = 5e-6,
    min_frequency_ratio: float = 0.1,
) -> LanguageFilters:
    """Build per-language Bloom filters from n-gram counts over the full ``text`` of each row with a ``lang``.

    Rows with a null language or no letters contribute nothing, and duplicate rows are each counted. Other columns
    are ignored. Empty input produces a model with no languages.

    Args:
        min_frequency: Minimum fraction of a language's n-grams that an n-gram must account for to enter its
            filter. This caps each filter at ``1 / min_frequency`` entries, regardless of corpus size.
        min_frequency_ratio: Minimum ratio of that frequency to the n-gram's highest frequency in any language.
            Without it, foreign-language quotations would add every n-gram to every language.
    """
    orders = tuple(orders)

    def count_ngrams_per_slice(batches: Batches) -> Iterator[tuple[str, pa.Table]]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for rows in slice_by_text_bytes(
                    [batch.filter(pc.equal(batch["lang"], lang))]
                ):
                    ngrams, _, _ = _hash_ngrams(rows["text"], orders)
                    yield lang.as_py(), pa.Table.from_struct_array(
                        pc.value_counts(ngrams)
                    )

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for group in batch_by_size(
            count_ngrams_per_slice(batches),
            lambda entry: len(entry[1]) + 64,
            _MAX_COUNTS_IN_MEMORY,
        ):
            for lang in dict(group):
                counts = pa.concat_tables(
                    table for table_lang, table in group if table_lang == lang
                )
                aggregated = counts.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                for batch in aggregated.to_batches():
                    yield {
                        "lang": pa.repeat(lang, len(batch)),
                        "gram": batch["values"],
                        "uses": batch["counts_sum"],
                    }

    labelled_docs = docs.select(col("lang").cast("string"), text_or_empty()).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_batches(
        labelled_docs, count_ngrams, "lang string, gram long, uses long"
    )
    with Scratch(docs.sparkSession) as scratch:
        counts, _ = scratch.save(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("uses").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        totals_by_lang = dict(totals.take(MAX_LANGUAGES + 1))
        if len(totals_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        cells = (
            _build_filter_cells(
                counts, totals_by_lang, min_frequency, min_frequency_ratio
            )
            if totals_by_lang
            else np.zeros((1, 1), np.uint8)
        )
    fill_ratios = np.array(
        [
            np.mean((cells[:, lang_index // 8] >> lang_index % 8) & 1)
            for lang_index in range(len(totals_by_lang))
        ]
    )
    return LanguageFilters(
        tuple(totals_by_lang), cells, fill_ratios**NUM_PROBES, orders
    )


def identify_languages(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred`` and ``score``.

    The prediction uses only the text, without truncation, and ``score`` is the predicted language's fraction of
    all corrected hits. A text that is null or has no letters gets ``und`` with score 0, as does every text if the
    model has no languages. Ties go to the language with more training data; with no hits, the score is 0.
    Duplicate rows are each returned, other columns are ignored, and empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Batches) -> Iterator[Columns]:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED_LANGUAGE])
        for rows in slice_by_text_bytes(batches):
            hits, has_letters = broadcast_model.value.corrected_hits(rows["text"])
            hits = np.pad(hits, ((0, 0), (0, 1)))
            label_indices = np.where(has_letters, hits.argmax(axis=1), len(labels) - 1)
            score = hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)
            yield {
                "doc_id": rows["doc_id"],
                "lang_pred": labels.take(label_indices),
                "score": score,
            }

    return map_batches(
        docs.select(doc_id(), text_or_empty()),
        predict,
        "doc_id long, lang_pred string, score double",
    )


def _hash_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hashes, the text index of each n-gram, and whether each text contains a letter.

    Letters are lowercased, and consecutive non-letter characters are collapsed into a single separator.
    """
    code_points, offsets = normalize_code_points(texts, r"\p{L}")
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    text_lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    hasher = KarpRabin(code_points[keep_mask])
    text_indices = np.repeat(np.arange(len(texts)), text_lengths)
    ngrams, ngram_text_indices = [], []
    for order in orders:
        windows = hasher.windows(order).view(np.int64)
        within_text = text_indices[order - 1 :] == text_indices[: len(windows)]
        ngrams.append(windows[within_text])
        ngram_text_indices.append(text_indices[order - 1 :][within_text])
    return np.concatenate(ngrams), np.concatenate(ngram_text_indices), text_lengths > 1


def _build_filter_cells(
    counts: DataFrame,
    totals_by_lang: dict[str, int],
    min_frequency: float,
    min_frequency_ratio: float,
) -> np.ndarray:
    lang_index = array_position(lit(list(totals_by_lang)), col("lang")).cast("int") - 1
    lang_total = get(lit([float(total) for total in totals_by_lang.values()]), "number")
    frequencies = counts.withColumn("number", lang_index).withColumn(
        "share", col("uses") / lang_total
    )
    probes = [
        shiftright("gram", probe * CELL_BITS).bitwiseAND((1 << CELL_BITS) - 1)
        for probe in range(NUM_PROBES)
    ]
    masks = (
        frequencies.filter(col("share") >= min_frequency)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .filter(col("share") >= min_frequency_ratio * col("top_share"))
        .select("number", explode(array(*probes).cast("array<int>")).alias("cell"))
        .groupBy("cell", expr("tinyint(number div 8)").alias("byte"))
        .agg(expr("smallint(bit_or(shiftleft(1, number % 8)))").alias("mask"))
        .toArrow()
    )
    cells = np.zeros((1 << CELL_BITS, -(-len(totals_by_lang) // 8)), np.uint8)
    cells[masks["cell"].to_numpy(), masks["byte"].to_numpy()] = masks["mask"].to_numpy()
    return cells
