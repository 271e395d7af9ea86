"""A read-only map from 64-bit hashes to rows of counts, as sorted arrays in memory-mapped files.

The leading bits of a hash select its shard, and the next bits a bucket of about a dozen entries.
Only the remaining bits need storing, along with an index into the shard's dictionary of distinct
count rows. Most n-grams have the same few counts, so the index fits in one byte.

Each task writes one shard, and the shards are then merged into a few files called *volumes*.
Lookups are vectorised across a volume's shards, so their cost is independent of the shard count.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from hoopline.llm import arrays

_VOLUME_BITS = 4

# Maximum number of memory-mapped volumes cached per worker; enough for several models.
_MAPPED_VOLUMES = 1024


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table of 2 ** `shard_bits` shards, stored in files named `<prefix>-<volume>`.

    Each hash maps to `width` counts. With four `key_bytes`, fewer than one lookup in 250 million
    returns another hash's counts because of a key collision.
    """

    prefix: str
    shard_bits: int
    width: int
    key_bytes: int = 4

    @property
    def volumes(self) -> int:
        return 1 << min(self.shard_bits, _VOLUME_BITS)

    @property
    def volume_shards(self) -> int:
        return (1 << self.shard_bits) // self.volumes

    def write(
        self, staging_dir: str, shard: int, hashes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Write a shard's ascending `hashes`, one column of `counts` each, to `staging_dir`."""
        count_groups = arrays.HashGroups(hash_columns(counts))
        table = counts[:, count_groups.firsts].T
        row_ids = count_groups.spread(
            np.arange(len(table), dtype=np.min_scalar_type(len(table)))
        )
        bucket_bits = max(0, len(hashes).bit_length() - 4)
        buckets, keys = self._split(hashes, np.uint64(bucket_bits))
        bucket_starts = np.searchsorted(
            buckets, np.arange((1 << bucket_bits) + 1)
        ).astype(np.int32)
        sections = [array.tobytes() for array in (table, keys, bucket_starts, row_ids)]
        sections = [section + bytes(8 + -len(section) % 8) for section in sections]
        offsets = arrays.lengths_to_offsets(list(map(len, sections)))
        layout = _ShardLayout(
            *offsets[:4], len(hashes), len(table), bucket_bits, row_ids.itemsize
        )
        write_file_atomically(
            self._draft(staging_dir, shard), [*sections, np.array(layout).tobytes()]
        )

    def bind(self, staging_dir: str, volume: int) -> None:
        """Merge a volume's staged shards into its file one at a time, with a footer of layouts."""

        def iter_chunks() -> Iterator[bytes]:
            layouts, offset = [], 0
            for shard in range(
                volume * self.volume_shards, (volume + 1) * self.volume_shards
            ):
                content = read_file(self._draft(staging_dir, shard))
                layouts.append(np.frombuffer(content[-_LAYOUT_BYTES:], np.int64).copy())
                layouts[-1][:4] += offset
                offset += len(content) - _LAYOUT_BYTES
                yield content[:-_LAYOUT_BYTES]
            yield np.stack(layouts, axis=1).tobytes()

        write_file_atomically(f"{self.prefix}-{volume}", iter_chunks())

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a column of counts for each hash, or zeros if the hash is not found."""
        groups = arrays.HashGroups(hashes)
        volumes, shards = np.divmod(
            get_shard_ids(groups.hashes, self.shard_bits), self.volume_shards
        )
        offsets = arrays.run_offsets(volumes)
        counts = np.zeros((self.width, len(shards)), np.int64)
        for volume, span in zip(
            volumes[offsets[:-1]].tolist(), map(slice, offsets, offsets[1:])
        ):
            counts[:, span] = self._search(
                *self._open(volume, shards[span]), groups.hashes[span]
            )
        return counts.take(groups.spread(np.arange(len(shards))), axis=1)

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct columns of counts and the number of hashes with each."""
        data, layout = self._open(*divmod(shard, self.volume_shards))
        table = np.frombuffer(data, np.int64, layout.rows * self.width, layout.table)
        row_ids = np.frombuffer(
            data, f"<u{layout.number_bytes}", layout.entries, layout.numbers
        )
        return table.reshape(-1, self.width).T, np.bincount(
            row_ids, minlength=layout.rows
        )

    def _open(
        self, volume: int, shards: np.ndarray | int
    ) -> tuple[np.ndarray, _ShardLayout]:
        data = _memory_map_file(f"{self.prefix}-{volume}")
        layouts = data[-_LAYOUT_BYTES * self.volume_shards :].view(np.int64)
        return data, _ShardLayout(
            *layouts.reshape(-1, self.volume_shards).take(shards, axis=1)
        )

    def _search(
        self, data: np.ndarray, layout: _ShardLayout, hashes: np.ndarray
    ) -> np.ndarray:
        """Look up counts by vectorised binary search for each bucket's last key <= the target."""
        buckets, target_keys = self._split(hashes, layout.bucket_bits.view(np.uint64))
        keys = data.view(target_keys.dtype)
        bucket_starts = data.view(np.int32)
        base = layout.keys // self.key_bytes
        position, end = (
            base + bucket_starts[layout.starts // 4 + buckets + step] for step in (0, 1)
        )
        for bit in reversed(range(int((end - position).max()).bit_length())):
            probe = position + (1 << bit)
            should_advance = (probe < end) & (
                keys.take(probe, mode="clip") <= target_keys
            )
            position += should_advance.astype(np.int64) << bit
        found = (position < end) & (keys[position] == target_keys)

        unaligned_uint32 = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
        raw_row_ids = unaligned_uint32[
            layout.numbers + (position - base) * layout.number_bytes
        ]
        row_offsets = (
            layout.table // 8
            + (raw_row_ids & (1 << 8 * layout.number_bytes) - 1) * self.width
        )
        return (
            data.view(np.int64).take(
                row_offsets + np.arange(self.width)[:, None], mode="clip"
            )
            * found
        )

    def _split(
        self, hashes: np.ndarray, bucket_bits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split `hashes` into bucket IDs and stored keys."""
        remainder = hashes << self.shard_bits
        keys = remainder << bucket_bits >> 64 - 8 * self.key_bytes
        return get_shard_ids(remainder, bucket_bits), keys.astype(f"<u{self.key_bytes}")

    def _draft(self, staging_dir: str, shard: int) -> str:
        return f"{staging_dir}/{self.prefix.rpartition('/')[2]}-{shard}"


class _ShardLayout(NamedTuple):
    """The byte offsets of a shard's four sections, and their sizes."""

    table: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    numbers: np.ndarray
    entries: np.ndarray
    rows: np.ndarray
    bucket_bits: np.ndarray
    number_bytes: np.ndarray


_LAYOUT_BYTES = 8 * len(_ShardLayout._fields)


def get_shard_ids(hashes: np.ndarray, shard_bits: int) -> np.ndarray:
    return (hashes >> 32 >> 32 - shard_bits).view(np.int64)


def hash_columns(rows: np.ndarray) -> np.ndarray:
    """Hash each column of a matrix of 64-bit integers."""
    hashes = np.full(rows.shape[1], 0x9E3779B97F4A7C15, np.uint64)
    for row in rows:
        hashes = arrays.mix64(hashes + row.view(np.uint64))
    return hashes


def write_file_atomically(location: str, chunks: Iterable[bytes]) -> None:
    """Write to a temporary file and rename it, so a failed task never exposes partial output."""
    file_system, path = _resolve(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def read_file(location: str) -> bytes:
    file_system, path = _resolve(location)
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location)


@lru_cache(maxsize=_MAPPED_VOLUMES)
def _memory_map_file(location: str) -> np.ndarray:
    """Memory-map a file. Local or mounted files are mapped in place; remote files are first
    downloaded to the executor's SparkFiles directory."""
    file_system, path = _resolve(location)
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_key = xxhash.xxh3_128_hexdigest(location.encode())
        remote_path = path
        path = os.path.join(SparkFiles.getRootDirectory(), f"volume-{cache_key}")
        if not os.path.exists(path):
            with file_system.open_input_stream(remote_path, compression=None) as stream:
                write_file_atomically(path, iter(lambda: stream.read(1 << 24), b""))
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), np.uint8)
