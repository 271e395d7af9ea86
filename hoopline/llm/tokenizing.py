"""Batch encoding and pre-tokenization, exactly as defined by a `tokenizers` file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hoopline.llm import arrays
from hoopline.llm.segments import SegmentCache
from hoopline.llm.words import is_space
from hoopline.llm.workers import load_cached

ID_TYPE = np.dtype("<u4")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

# A tokenizer is tested on all triples of these strings before segmentation is enabled.
_PROBE_PARTS = (
    "ab",
    "Z",
    "é",
    "7",
    "'s",
    ".",
    ",",
    "-",
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\u0301",
)

# Terminates each pre-token. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of `name` in `directory`, which defaults to $TOKENIZER_DIR.

    The file must exist on every executor.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> BatchTokenizer:
    """Return the worker's cached tokenizer, whose segment caches persist across tasks."""
    return load_cached(BatchTokenizer.from_file, path)


class BatchTokenizer:
    """Tokenizes batches of text without truncating, padding or adding special tokens.

    Special token strings in the input are encoded as single tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._specials = {token.content for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._plain_specials = not any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        )
        self.cuts_words = self._plain_specials and self._survives_cuts()
        self._ids = SegmentCache(self._encode)
        self._pre_tokens = SegmentCache(self._separate)

    @classmethod
    def from_file(cls, path: str) -> BatchTokenizer:
        return cls(Tokenizer.from_file(path))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        token_ids = self._ids.apply(*self._cut(texts))
        if end_id is not None:
            token_ids = pc.binary_join_element_wise(
                token_ids, np.array(end_id, ID_TYPE).tobytes(), b""
            )
        return arrays.from_binary(token_ids, ID_TYPE)

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the UTF-8 pre-tokens passed to the model, and their per-text offsets.

        Only distinct segments are split and compared; their occurrences are tracked by index.
        """
        if not self._plain_specials:
            raise ValueError(
                "Added tokens that depend on their surroundings are not supported"
            )
        packed_pre_tokens, segment_indices, text_offsets = self._pre_tokens.distinct(
            *self._cut(texts)
        )
        data, byte_offsets = arrays.from_binary(packed_pre_tokens, np.uint8)
        is_separator = data == _SEPARATOR[0]
        ends = np.flatnonzero(is_separator)
        pre_token_offsets = np.append(0, ends - np.arange(len(ends)))
        pre_tokens = arrays.to_binary(
            data[~is_separator], pre_token_offsets
        ).dictionary_encode()
        segment_offsets = np.searchsorted(ends, byte_offsets)
        lengths = np.diff(segment_offsets)[segment_indices]
        return (
            pre_tokens.take(arrays.ranges(segment_offsets[segment_indices], lengths)),
            arrays.lengths_to_offsets(lengths)[text_offsets],
        )

    def count_pieces(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens the model produces for each pre-token."""
        tokenize = self._tokenizer.model.tokenize
        strings = arrays.to_objects(pre_tokens.cast(pa.string()))
        counts = (
            1 if string in self._specials else len(tokenize(string))
            for string in strings
        )
        return np.fromiter(counts, np.int64, len(strings))

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = arrays.from_binary(texts, np.uint8)
        return data, offsets, _find_word_ends(data) & self.cuts_words

    def _encode(self, segments: list[str]) -> Iterator[bytes]:
        # Disable tokenizer threads because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for encoding in self._tokenizer.encode_batch_fast(
            segments, add_special_tokens=False
        ):
            yield array("I", encoding.ids).tobytes()

    def _separate(self, segments: list[str]) -> Iterator[bytes]:
        for segment in segments:
            yield b"".join(
                [pre_token.encode() + _SEPARATOR for pre_token in self._split(segment)]
            )

    def _split(self, text: str) -> list[str]:
        pre_tokens = []
        for part in self._special.split(text):
            if part in self._specials:
                pre_tokens.append(part)
                continue
            if part and self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            if self._pre_tokenizer is not None:
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
            elif part:
                pre_tokens.append(part)
        return pre_tokens

    def _survives_cuts(self) -> bool:
        """Check that segmenting a probe preserves its pre-tokens. If not, texts are not split."""
        probe = "".join(map("".join, product(_PROBE_PARTS, repeat=3))) + " ".join(
            self._specials
        )
        data = np.frombuffer(probe.encode(), np.uint8)
        segments = np.split(data, np.flatnonzero(_find_word_ends(data)) + 1)
        pre_tokens = [
            pre_token
            for segment in segments
            for pre_token in self._split(segment.tobytes().decode())
        ]
        return pre_tokens == self._split(probe)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag bytes that precede a whitespace run, and letters followed by a period or comma."""
    space_mask = is_space(data)
    is_word_end = space_mask[1:] & ~space_mask[:-1]
    multibyte_ends = np.flatnonzero(is_word_end & (data[:-1] >= 0x80))
    is_word_end[multibyte_ends] = ~_IS_MULTIBYTE_SPACE_BYTE[data[multibyte_ends - 1]]
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    return is_word_end | is_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
