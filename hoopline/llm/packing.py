"""Packs tokenized documents into training windows using sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) is online: it tracks the number of open windows at each fill
level and places each item where the sum of the squared counts increases least. This keeps fill
levels varied, so later items can find an exact fit. Documents are hash-partitioned by id into
*streams* of bounded size, which are tokenized and packed independently.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.llm.corpus import Corpus, split_text_batches, get_texts
from hoopline.llm.shuffles import repartition_evenly
from hoopline.llm.tokenizing import ID_TYPE, load_tokenizer

WINDOW_TOKENS = 4096

# Padding tokens allowed at the end of a window to avoid splitting a document.
TOLERATED_GAP = 32

# Target text size per stream. A task holds all of a stream's token ids in memory.
STREAM_BYTES = 16 << 20

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)
_WINDOWS_PER_BATCH = 256
_NO_WINDOW = 1 << 30


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW_TOKENS,
    tolerated_gap: int = TOLERATED_GAP,
    stream_bytes: int = STREAM_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into windows, returning one row per document piece.

    Each document is encoded with the tokenizer at `tokenizer_path` and terminated with `end_id`.
    A piece holds `length` of the document's `doc_tokens` tokens, beginning at `start`, as
    little-endian 32-bit `ids`. It is placed at `offset` in the window `sequence_id`.

    All but one window per stream have at most `tolerated_gap` unused tokens. Set it to `window` to
    never split a document that fits. Null or empty text produces one piece containing `end_id`.
    See `corpus` for other edge cases.
    """
    if window < 1 or tolerated_gap < 0:
        raise ValueError(
            "Need a window of at least one token and a gap that is not negative"
        )
    corpus = Corpus.of(documents)
    n_streams = corpus.n_bytes // stream_bytes + 1

    def pack_stream(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tokens_by_doc = {}
        for batch in split_text_batches(batches):
            token_ids, bounds = load_tokenizer(tokenizer_path).encode(
                get_texts(batch), end_id
            )
            tokens_by_doc.update(
                zip(
                    batch["doc_id"].to_numpy().tolist(),
                    np.split(token_ids, bounds[1:-1]),
                )
            )
        doc_lengths = [
            (doc_id, len(tokens_by_doc[doc_id])) for doc_id in sorted(tokens_by_doc)
        ]
        windows = fill_windows(doc_lengths, window, tolerated_gap)
        sequences = [
            (n * n_streams + key[0].as_py(), pieces) for n, pieces in enumerate(windows)
        ]
        for start in range(0, len(sequences), _WINDOWS_PER_BATCH):
            yield _build_piece_batch(
                sequences[start : start + _WINDOWS_PER_BATCH], tokens_by_doc
            )

    df = corpus.rows.withColumn(
        "stream", F.pmod(F.xxhash64("doc_id"), F.lit(n_streams))
    )
    return (
        repartition_evenly(df, "stream", n_streams)
        .groupBy("stream")
        .applyInArrow(pack_stream, _PIECE_SCHEMA)
    )


def build_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens` and `ids`.

    `ids` is padded to `window` with `pad_id`, unless `n_tokens` is a power of two.
    """
    ordered_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).getField(
        "ids"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_pieces, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded = F.rpad(
        "ids", window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded)
    )


def fill_windows(
    doc_lengths: Iterable[tuple[int, int]], window: int, tolerated_gap: int
) -> list[list[Piece]]:
    """Pack one stream of (doc_id, length) pairs, splitting documents longer than `window`."""
    packer = SumOfSquaresPacker(window)
    for doc_id, length in doc_lengths:
        for start in range(0, length, window):
            packer.place(Piece(doc_id, start, min(window, length - start)))
    return packer.close(tolerated_gap)


class SumOfSquaresPacker:
    """Online bin packer that tracks one stream's windows by fill level."""

    def __init__(self, window: int):
        self._window = window
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)
        # Per-level counts, stored as the change in the sum of squares when a window leaves or
        # reaches each level. Empty and full windows are excluded.
        self._leaving = np.full(window + 1, _NO_WINDOW, np.int32)
        self._reaching = np.ones(window + 1, np.int32)
        self._leaving[0] = self._reaching[window] = 0

    def place(self, piece: Piece) -> None:
        """Add `piece` where the sum of squares increases least. Ties go to the fullest window."""
        max_level = self._window - piece.length
        costs = self._leaving[: max_level + 1] + self._reaching[piece.length :]
        level = max_level - int(costs[::-1].argmin())
        pieces = self._at_level[level].pop() if level else []
        pieces.append(piece)
        self._at_level[level + piece.length].append(pieces)
        self._recount(level)
        self._recount(level + piece.length)

    def close(self, tolerated_gap: int) -> list[list[Piece]]:
        """Finalize and return all windows, splitting the emptiest to fill gaps in the others."""
        levels = sorted(self._at_level, reverse=True)
        windows = [pieces for level in levels for pieces in self._at_level[level]]
        index = 0
        while index < len(windows):
            pieces = windows[index]
            gap = self._window - sum(piece.length for piece in pieces)
            while gap > tolerated_gap and windows[-1] is not pieces:
                doc_id, start, length = windows[-1].pop()
                pieces.append(Piece(doc_id, start, min(length, gap)))
                if length > gap:
                    windows[-1].append(Piece(doc_id, start + gap, length - gap))
                elif not windows[-1]:
                    windows.pop()
                gap -= pieces[-1].length
            index += 1
        return windows

    def _recount(self, level: int) -> None:
        if 0 < level < self._window:
            count = len(self._at_level[level])
            self._leaving[level] = 1 - 2 * count if count else _NO_WINDOW
            self._reaching[level] = 1 + 2 * count


def _build_piece_batch(
    sequences: list[tuple[int, list[Piece]]], tokens_by_doc: dict[int, np.ndarray]
) -> pa.RecordBatch:
    rows, token_bytes = [], []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, length in pieces:
            rows.append(
                (doc_id, start, length, len(tokens_by_doc[doc_id]), sequence_id, offset)
            )
            token_bytes.append(tokens_by_doc[doc_id][start : start + length].tobytes())
            offset += length
    column_names = [column.split()[0] for column in _PIECE_SCHEMA.split(",")]
    return pa.record_batch(
        [*np.array(rows, np.int64).T, pa.array(token_bytes, pa.binary())], column_names
    )
