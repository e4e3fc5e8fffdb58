"""Represent the words in a block of texts as flat NumPy arrays to avoid per-word Python loops in tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20

# Translation tables that normalize each byte and map word delimiters to a space.
PRESERVE_CASE = bytes(SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256))
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in LOWER_CASE
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 24


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``offsets[t]`` up to ``offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE) -> "Words":
        raw, bounds = concat_texts(texts, b" ")
        data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
        word_bounds = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = word_bounds[0::2].copy()
        ends = word_bounds[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        bounds = counts_to_offsets(self.ends - self.starts)
        buffers = [
            None,
            pa.py_buffer(bounds),
            pa.py_buffer(self.data.tobytes().translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def strings_at(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        lengths = self.ends[indices] - self.starts[indices]
        content = self.data.take(concat_ranges(self.starts[indices], lengths))
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(lengths)),
            pa.py_buffer(content),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(indices), buffers)

    def eight_bytes(self, byte_offset: int) -> np.ndarray:
        """Read eight bytes of each word at ``byte_offset`` as a uint64, zero-padded past the end of the word."""
        remaining = self.ends - self.starts - byte_offset
        indices = np.flatnonzero(remaining > 0) if byte_offset else slice(None)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        chunks = np.zeros(len(remaining), np.uint64)
        chunks[indices] = uint64_view[
            self.starts[indices] + byte_offset
        ] & _LOW_BYTES.take(remaining[indices], mode="clip")
        return chunks

    def joined(self) -> pa.LargeBinaryArray:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            make_list_array(self.strings(), self.offsets),
            pa.scalar(b" ", pa.large_binary()),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            indices = np.flatnonzero(lengths > byte_offset)
            chunks = (
                uint64_view[self.starts[indices] + byte_offset]
                & _LOW_BYTES[np.minimum(lengths[indices] - byte_offset, 8)]
            )
            hashes[indices] = mix64(hashes[indices]) ^ chunks
        for word_index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def concat_texts(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts (nulls as empty), each followed by ``terminator``, and return the bytes and text offsets."""
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
    )
    bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(texts) + 1)
    return terminated.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def iter_blocks(texts: pa.Array, block_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return consecutive slices of about ``block_bytes`` to limit task memory usage. Texts are never split."""
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    block_starts = np.flatnonzero(run_starts(offsets[:-1] // block_bytes)).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] * 0x9E3779B97F4A7C15 + hashes[step:])
    return hashes


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def make_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
