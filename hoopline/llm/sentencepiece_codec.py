"""SentencePiece encoding via the `tokenizers` library, with parity checks and decoding."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hoopline.llm import arrays
from hoopline.llm.corpus import BATCH_BYTES, Corpus, get_texts
from hoopline.llm.segments import SegmentCache
from hoopline.llm.sentencepiece_model import SPACE_MARKER, PieceModel
from hoopline.llm.workers import prepare_workers, load_cached

THREADS = 2

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(documents: DataFrame, model_path: str, threads: int = THREADS) -> DataFrame:
    """Tokenize documents into `doc_id`, `n_tokens` and `ids`, without BOS or EOS tokens.

    `parity` is true if SentencePiece itself produces the same ids for the unsplit text; on a
    mismatch, its ids are returned. `round_trip` is true if the ids decode to the original text,
    which fails if the model normalizes it or it contains U+2581. Each worker uses `threads`
    threads, fixed at its first batch. Null or empty text yields no ids. See `corpus` for other
    edge cases.
    """

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
        codec = load_codec(model_path)
        texts = get_texts(batch)
        ids, offsets, parity = codec.encode(texts)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_list_array(ids, offsets),
                "parity": parity,
                "round_trip": pc.equal(codec.decode(ids, offsets), texts),
            }
        )

    schema = (
        "doc_id long, n_tokens long, ids array<int>, parity boolean, round_trip boolean"
    )
    return Corpus.of(documents).map_batches(encode_batch, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null `ids` decode to empty text. Control ids, null elements and out-of-vocabulary ids are
    skipped. Each invalid UTF-8 byte is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for chunk in arrays.slice_by_weight(lengths, BATCH_BYTES // 4):
                ids = batch["ids"][chunk].flatten().fill_null(-1).to_numpy()
                texts = load_codec(model_path).decode(
                    ids, arrays.lengths_to_offsets(lengths[chunk])
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk], "text": texts})

    prepare_workers(encoded.sparkSession)
    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")


def load_codec(path: str) -> Codec:
    """Return the worker's cached codec, whose segment cache persists across tasks."""
    return load_cached(Codec.from_file, path)


class Codec:
    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        self._splits = model.splits_at_blanks
        self._backend = model.to_tokenizer()
        self._original = SentencePieceProcessor(model_proto=content)
        self._segments = SegmentCache(self._encode_segments)
        # Both lookup tables end with a sentinel entry for out-of-vocabulary ids.
        self._surfaces = pa.array([*map(model.surface, model.pieces), b""], pa.binary())
        self._opens_word = np.array(
            [*(p.text.startswith(SPACE_MARKER) for p in model.pieces), False]
        )

    @classmethod
    def from_file(cls, path: str) -> Codec:
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids, text offsets, and whether both libraries agree per text."""
        # Every segment is a space, which the model's dummy prefix replaces, plus at least one byte.
        data, offsets = arrays.from_binary(
            pc.binary_join_element_wise("", texts, " "), np.uint8
        )
        is_space = data == ord(" ")
        split_mask = (
            is_space[1:]
            & ~is_space[:-1]
            & (data[:-1] != SPACE_MARKER.encode()[-1])
            & self._splits
        )
        split_mask[offsets[offsets >= 2] - 2] = False
        encoded = self._segments.apply(data, offsets, split_mask)
        expected = self._expected(texts)
        parity = pc.equal(encoded, expected)
        ids, offsets = arrays.from_binary(
            pc.if_else(parity, encoded, expected), np.int32
        )
        return ids, offsets, parity.to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.minimum(ids.view(np.uint32), len(self._surfaces) - 1)
        data, byte_offsets = arrays.from_binary(self._surfaces.take(ids), np.uint8)
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self._model.dummy_prefix or self._model.squeeze_blanks:
            non_empty = starts < ends
            first_visible = (
                np.searchsorted(byte_offsets, starts[non_empty], "right") - 1
            )
            starts[non_empty] += self._opens_word[ids[first_visible]]
        content = data.tobytes()
        return pa.array(
            [_decode_utf8(content[start:end]) for start, end in zip(starts, ends)],
            pa.string(),
        )

    def _encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        words = [segment[1:] for segment in segments]
        for encoding in self._backend.encode_batch_fast(
            words, add_special_tokens=False
        ):
            yield array("i", encoding.ids).tobytes()

    def _expected(self, texts: pa.Array) -> pa.Array:
        """Encode whole texts with SentencePiece, so the parity check also catches bad splits."""
        ids = map(self._original.encode, arrays.to_objects(texts))
        return pa.array([array("i", row).tobytes() for row in ids], pa.binary())


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )
