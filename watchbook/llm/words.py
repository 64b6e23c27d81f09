"""Tokenize a batch of texts into words, stored as offsets into a single UTF-8 buffer."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchbook.llm.batches import group_into_lists, sizes_to_offsets

SPACE = ord(" ")
SPANS_TYPE = "array<struct<start: int, end: int>>"


def _make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a translation table that optionally lowercases A-Z, then maps separators to spaces."""
    all_bytes = bytes(range(256))
    return re.sub(separators, b" ", all_bytes.lower() if lower else all_bytes)


# Tokenization modes. Non-ASCII characters are never treated as separators or lowercased.
CASE_SENSITIVE_TABLE = _make_translation_table(rb"[\x20\x09-\x0D]", lower=False)
LOWERCASE_TABLE = _make_translation_table(rb"[\x20\x09-\x0D]", lower=True)
ALPHANUMERIC_TABLE = _make_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower=True
)
ALPHABETIC = _make_translation_table(rb"[\x00-\x60\x7B-\x7F]", lower=True)


def encode_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their byte offsets.

    Nulls are treated as empty strings.
    """
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        empty, separator = pa.array([b"", terminator], pa.large_binary())
        binary = pc.binary_join_element_wise(binary, empty, separator)
    _, offset_buffer, content = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_at_offsets(
    content: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Return zero-copy slices of ``content`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedBatch:
    """A batch of texts split into word tokens, indexed consecutively across the batch.

    Attributes:
        content: The original UTF-8 bytes, with a line feed after each text.
        bounds: The start offset of each text in ``content``, followed by the final end offset.
        data: ``content`` after applying the translation table.
        starts, ends: The start and end byte offsets of each token.
        first: The index of each text's first token, followed by the total token count.
        counts: The token count of each text.
        owners: The index of the text that contains each token.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        self.content, self.bounds = encode_utf8(texts, b"\n")
        self.data = np.frombuffer(self.content.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the concatenated tokens, each followed by one space, and their offsets."""
        mask = self.data != SPACE
        mask[self.ends] = True
        return self.data[mask].tobytes(), sizes_to_offsets(self.ends - self.starts + 1)

    def array(self) -> pa.LargeBinaryArray:
        """Return the tokens as an Arrow array, each with a trailing space."""
        return split_at_offsets(*self.spaced())

    def ids(self) -> np.ndarray:
        """Dictionary-encode the tokens as zero-based IDs, valid only within this batch."""
        return self.array().dictionary_encode().indices.to_numpy()

    def eight_bytes(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Pack up to eight bytes of ``data`` at each offset into an unsigned 64-bit integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return strided_view[offsets] << (64 - 8 * np.minimum(n_bytes, 8)).astype(
            np.uint64
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` tokens within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that fall in any of the ``[start, end)`` ranges."""
        size = len(self) + 1
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        return depth[:-1] > 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of maximal runs of selected tokens within each text."""
        continues = np.zeros(len(self) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[self.first] = False
        return (
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of selected tokens as zero-based, end-exclusive spans."""
        starts, ends = self.runs(mask)
        text_indices = self.owners[starts]
        relative_bounds = [
            starts - self.first[text_indices],
            ends - self.first[text_indices],
        ]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        return group_into_lists(spans, text_indices, len(self.counts))

    def ranges(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans to batch-level start and end token indices."""
        flat = spans.flatten()
        offsets = self.first[pc.list_parent_indices(spans).to_numpy()]
        return (
            flat.field("start").to_numpy() + offsets,
            flat.field("end").to_numpy() + offsets,
        )
