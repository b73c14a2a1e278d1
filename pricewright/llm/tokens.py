"""Vectorized byte and word tokenization of text batches, with no Python object per token. Nulls count as empty."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sum_segments,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD_BYTE = bytes(not (byte == 0x20 or 0x09 <= byte <= 0x0D) for byte in range(256))
_IS_TERM_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Pad the buffer with spaces so that an 8-byte read from any word stays in bounds.
_PADDING = b" " * 8


def _concat_texts(texts: pa.Array, separator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, prefixing each with ``separator``, and return the buffer and their start offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return separator.join([b"", *parts, _PADDING]), sizes_to_offsets(
        sizes + len(separator)
    ) + len(separator)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch. Token indices are batch-wide: text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    raw: bytes
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def _slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def _without(
        self,
        keep_starts: list[np.ndarray],
        keep_ends: list[np.ndarray],
        span_text_ids: np.ndarray,
    ) -> pa.Array:
        """Rebuild each text by concatenating the byte ranges around its removed spans."""
        parts = self._slices(
            np.sort(np.concatenate(keep_starts)), np.sort(np.concatenate(keep_ends))
        )
        offsets = sizes_to_offsets(
            np.bincount(span_text_ids, minlength=len(self.counts)) + 1
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, pa.array(parts, pa.binary())), b""
        )


@dataclass(frozen=True)
class Bytes(Tokens):
    """Byte-level tokenization, with one token per UTF-8 byte."""

    @classmethod
    def split(cls, texts: pa.Array) -> "Bytes":
        return cls(*_concat_texts(texts, b""))

    @property
    def symbols(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8, self.bounds[-1])

    hashes = symbols

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return self._slices(starts, ends)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given disjoint token spans removed."""
        return self._without(
            [self.bounds[:-1], ends], [starts, self.bounds[1:]], self.text_of(starts)
        )


@dataclass(frozen=True)
class Words(Tokens):
    """Word-level tokenization. ``starts``, ``ends`` and ``text_starts`` are byte offsets into ``raw``."""

    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, fold_ascii: bool = False) -> "Words":
        """Split the texts on ASCII whitespace."""
        raw, text_starts = _concat_texts(texts, b" ")
        in_word = np.frombuffer(raw.translate(_IS_WORD_BYTE), bool)
        return cls._of_runs(raw.lower() if fold_ascii else raw, text_starts, in_word)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and split on whitespace and on ASCII, Latin-1 and Unicode general punctuation."""
        raw, text_starts = _concat_texts(pc.utf8_lower(texts), b" ")
        data = np.frombuffer(raw, np.uint8)
        in_term = np.frombuffer(raw.translate(_IS_TERM_BYTE), bool).copy()
        latin1_starts = np.flatnonzero(data == 0xC2)
        three_byte_starts = np.flatnonzero(data == 0xE2)
        in_term[latin1_starts[:, None] + np.arange(2)] = False
        in_term[
            three_byte_starts[data[three_byte_starts + 1] <= 0x81][:, None]
            + np.arange(3)
        ] = False
        return cls._of_runs(raw, text_starts, in_term)

    @classmethod
    def _of_runs(
        cls, raw: bytes, text_starts: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        return cls(raw, np.searchsorted(starts, text_starts), starts, ends, text_starts)

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.ends - self.starts

    @cached_property
    def owners(self) -> np.ndarray:
        return sizes_to_segment_ids(self.counts)

    def load(self, offsets: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian integer."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(self.load(self.starts, self.sizes)) + self.sizes.view(np.uint64)
        long_words = np.flatnonzero(self.sizes > 8)
        n_tail_chunks = (self.sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = mix64(
            self.load(self.starts[word_idx] + offsets, self.sizes[word_idx] - offsets)
            + offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] += sum_segments(tail_hashes, sizes_to_offsets(n_tail_chunks))
        return mix64(hashes)

    @cached_property
    def symbols(self) -> np.ndarray:
        """Dictionary-encoded word IDs, which are collision-free but only valid within this batch."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.raw))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.raw)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return (
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def neighbour_hashes(self, offset: int) -> np.ndarray:
        """Return the hash of the word ``offset`` positions ahead in the same text, or 0 if there is none."""
        neighbour_idx = np.arange(len(self.starts)) + offset
        in_bounds = (neighbour_idx >= self.bounds[self.owners]) & (
            neighbour_idx < self.bounds[self.owners + 1]
        )
        return np.roll(self.hashes, -offset) * in_bounds

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return self._slices(self.starts[starts], self.ends[ends - 1])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given disjoint word spans and their trailing whitespace removed."""
        text_ids = self.text_of(starts)
        text_ends = self.text_starts[1:] - 1
        span_ends = np.minimum(
            np.append(self.starts, len(self.raw))[ends], text_ends[text_ids]
        )
        return self._without(
            [self.text_starts[:-1], span_ends],
            [self.starts[starts], text_ends],
            text_ids,
        )

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Convert word spans to two rows (starts, ends) of zero-based, half-open code point offsets in their texts."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.raw, np.uint8) & 0xC0 == 0x80
        )
        byte_offsets = np.stack(
            (
                self.text_starts[self.text_of(starts)],
                self.starts[starts],
                self.ends[ends - 1],
            )
        )
        char_offsets = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return char_offsets[1:] - char_offsets[0]
