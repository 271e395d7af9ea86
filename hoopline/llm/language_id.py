"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of character n-grams, of all lengths
up to a limit, that occur in both, normalised so that a text scores 1 with itself. N-grams are
hashed into a bitmap, so the kernel for a batch of texts is a single matrix product.

The Nystrom method represents each text by its kernel values against a few *landmark* texts. A
one-vs-rest regression for each language is fitted on those values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm import arrays
from hoopline.llm.workers import clear_worker_cache, prepare_workers
from hoopline.operators.ranking import top_n_per_key
from hoopline.sources.scratch import materialize

UNDETERMINED = "und"

# Size limits for the training sample.
TEXTS_PER_LANGUAGE = 1000
LANDMARKS_PER_LANGUAGE = 96
MAX_TEXTS = 200_000
MAX_LANDMARKS = 2048

_LETTER_PATTERN = r"\p{L}"

# Tile size for one matrix product, in bitmap cells and in bytes of text.
_TILE_CELLS = 1 << 22
_TILE_BYTES = 1 << 18


@dataclass(frozen=True)
class SpectrumKernel:
    """Hashes lower-cased n-grams of 1 to `longest` characters into 2 ** `bits` bitmap cells."""

    longest: int = 4
    bits: int = 16

    def tiles(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and presence bitmaps for each tile of `texts`."""
        clear_worker_cache()
        min_weight = max(1, (_TILE_BYTES << self.bits) // _TILE_CELLS)
        weights = np.maximum(pc.binary_length(texts).to_numpy(), min_weight)
        for span in arrays.slice_by_weight(weights, _TILE_BYTES):
            yield span, self.presence(texts[span])

    def presence(self, texts: pa.Array) -> np.ndarray:
        padded = arrays.to_objects(
            pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
        )
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        code_points = np.maximum(code_points, ord(" "))
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        end_offsets = np.cumsum(lengths)
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << self.bits, lengths
        )

        # The last cell is a sentinel for n-grams that run past the end of their text.
        bitmap = np.zeros((len(texts) << self.bits) + 1, bool)
        hashes = np.zeros(len(code_points), np.uint32)
        for char_offset in range(min(self.longest, len(code_points))):
            hashes ^= hashes >> 15
            hashes[: len(code_points) - char_offset] += code_points[char_offset:]
            hashes *= np.uint32(0x9E3779B1)
            cell_indices = row_offsets | hashes >> 32 - self.bits
            overrun = np.minimum(lengths, char_offset)
            cell_indices[arrays.ranges(end_offsets - overrun, overrun)] = (
                len(bitmap) - 1
            )
            bitmap[cell_indices] = True
        return bitmap[:-1].reshape(len(texts), 1 << self.bits)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of `weights` per bitmap cell.

    `weights` is the product of the landmarks' bitmaps and their coefficients. Precomputing it gives
    the regression outputs without computing a text's kernel row.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        kernel: SpectrumKernel = SpectrumKernel(),
        texts_per_language: int = TEXTS_PER_LANGUAGE,
        landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
        ridge: float = 0.1,
        max_texts: int = MAX_TEXTS,
        max_landmarks: int = MAX_LANDMARKS,
    ) -> LanguageModel:
        """Fit on `text` and `lang`, using the `texts_per_language` texts with the smallest hashes.

        Two limits bound the sample regardless of the number of labels. Languages are added in
        descending frequency while another `texts_per_language` texts fit within `max_texts`, which
        allows up to 200 by default. If their landmarks would exceed `max_landmarks`, that limit is
        split evenly between them. A task holds all landmarks and 256 kB of weights per language.

        Rows without a language or a letter are ignored, and duplicates count once. If no rows
        remain, the model has no languages.
        """
        prepare_workers(labelled_df.sparkSession)
        texts_per_language = min(texts_per_language, max_texts)
        max_languages = min(max_texts // texts_per_language, max_landmarks)
        sample = materialize(
            _sample_training_texts(labelled_df, texts_per_language, max_languages),
            "language-sample",
        )
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        if not languages:
            return cls(kernel, (), np.zeros((1 << kernel.bits, 0), np.float32))

        landmark_quota = min(landmarks_per_language, max_landmarks // len(languages))
        landmarks = _Landmarks.of(
            sample.filter(F.col("rank") <= landmark_quota), kernel
        )
        gram, moments = _build_normal_equations(sample, kernel, landmarks, languages)
        coefficients, *_ = np.linalg.lstsq(
            gram + ridge * landmarks.gram(), moments, rcond=1e-10
        )
        return cls(kernel, languages, landmarks.weigh(coefficients))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, that language's share of the positive regression outputs.

        All rows are kept, including duplicates, and existing columns with these names are replaced.
        The result is `und` and 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken by language name. Texts are never truncated.
        """
        prepare_workers(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.classify(texts)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        prediction = classify.asNondeterministic()(F.make_valid_utf8("text"))
        scored_df = df.withColumn("lang_pred", prediction).withColumn(
            "score", F.col("lang_pred.score")
        )
        return scored_df.withColumn("lang_pred", F.col("lang_pred.lang_pred"))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        texts = texts.cast(pa.string()).fill_null("")
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            values = self.values(texts)[has_letter]
            positive = np.maximum(values, 0)
            label_indices[has_letter] = values.argmax(axis=1)
            scores[has_letter] = positive.max(axis=1) / np.maximum(
                positive.sum(axis=1), 1e-30
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def values(self, texts: pa.Array) -> np.ndarray:
        """Return the regression output for each text and language."""
        values = np.empty((len(texts), len(self.languages)))
        for span, bitmaps in self.kernel.tiles(texts):
            values[span] = bitmaps.astype(np.float32) @ self.weights / _norms(bitmaps)
        return values


@dataclass(frozen=True)
class _Landmarks:
    """The landmarks' bitmaps, packed at eight cells per byte."""

    packed: np.ndarray

    @classmethod
    def of(cls, landmark_df: DataFrame, kernel: SpectrumKernel) -> _Landmarks:
        def pack_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for _, bitmaps in kernel.tiles(batch["text"].cast(pa.string())):
                    yield pa.record_batch(
                        {"bits": list(map(bytes, np.packbits(bitmaps, axis=1)))}
                    )

        rows = (
            landmark_df.select("text").mapInArrow(pack_bitmaps, "bits binary").collect()
        )
        distinct_bitmaps = sorted({bytes(row.bits) for row in rows})
        return cls(
            np.stack([np.frombuffer(bits, np.uint8) for bits in distinct_bitmaps])
        )

    def kernel_rows(self, bitmaps: np.ndarray) -> np.ndarray:
        """Compute the kernel between each bitmap and each landmark."""
        active_cells = np.flatnonzero(bitmaps.any(axis=0))
        features = bitmaps.take(active_cells, axis=1).astype(np.float32)
        kernel_blocks = [
            features
            @ tile.take(active_cells, axis=1).astype(np.float32).T
            / _norms(tile).T
            for _, tile in self._tiles()
        ]
        return np.hstack(kernel_blocks) / _norms(bitmaps)

    def gram(self) -> np.ndarray:
        bitmap_words = self.packed.view(np.uint64)
        overlaps = np.stack(
            [np.bitwise_count(bitmap_words & row).sum(axis=1) for row in bitmap_words]
        )
        return overlaps / np.sqrt(np.outer(overlaps.diagonal(), overlaps.diagonal()))

    def weigh(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the model weights, quantised so that any sum of them is exact in float32.

        This makes a text's score independent of the summation order of the matrix product.
        """
        weights = sum(
            tile.T @ (coefficients[span] / _norms(tile)) for span, tile in self._tiles()
        )
        step = 2.0 ** (np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
        return (np.round(weights / step) * step).astype(np.float32)

    def _tiles(self) -> Iterator[tuple[slice, np.ndarray]]:
        cell_counts = np.full(len(self.packed), 8 * self.packed.shape[1])
        for span in arrays.slice_by_weight(cell_counts, _TILE_CELLS):
            yield span, np.unpackbits(self.packed[span], axis=1).view(bool)


def _norms(bitmaps: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in bitmaps])


def _sample_training_texts(
    labelled_df: DataFrame, texts_per_language: int, max_languages: int
) -> DataFrame:
    """Sample distinct texts of the most frequent languages by smallest hash, adding `rank`.

    Texts are counted per language first, so only about twice the sample size has to be ranked.
    """
    spark = labelled_df.sparkSession
    df = labelled_df.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN))
    df = df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    text_counts = df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    text_counts = (
        text_counts.orderBy(F.desc("texts"), "lang").limit(max_languages).toArrow()
    )

    texts_with_counts = df.join(F.broadcast(spark.createDataFrame(text_counts)), "lang")
    candidates = texts_with_counts.filter(
        F.col("draw") * F.col("texts") <= 2 * texts_per_language + 100
    ).distinct()
    sample = top_n_per_key(candidates, ["lang"], ["draw"], texts_per_language)
    return sample.repartition(spark.sparkContext.defaultParallelism)


def _build_normal_equations(
    sample: DataFrame,
    kernel: SpectrumKernel,
    landmarks: _Landmarks,
    languages: tuple[str, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K holds the sample's kernel rows and Y its one-hot labels."""
    n_landmarks = len(landmarks.packed)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for span, bitmaps in kernel.tiles(batch["text"].cast(pa.string())):
                kernel_rows = landmarks.kernel_rows(bitmaps)
                total += kernel_rows.T @ np.hstack(
                    [kernel_rows, np.eye(len(languages))[labels[span]]]
                )
        yield pa.record_batch({"landmark": np.arange(n_landmarks), "sums": list(total)})

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        sums = (
            arrays.combine_chunks(group["sums"])
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
            .sum(axis=0)
        )
        return pa.table({"landmark": group["landmark"][:1], "sums": [sums]})

    schema = "landmark long, sums array<double>"
    landmark_sums = (
        sample.mapInArrow(compute_partial_sums, schema)
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
    )
    total = np.stack(landmark_sums.toArrow().sort_by("landmark")["sums"].to_numpy())
    return total[:, :n_landmarks], total[:, n_landmarks:]
