"""A common interface to Hugging Face, tiktoken and SentencePiece vocabulary files."""

from __future__ import annotations

import base64
import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from watchbook.llm.batches import sizes_to_offsets
from watchbook.llm.words import SPACE, split_at_offsets, encode_utf8

# Pre-tokenization pattern for byte-level BPE, which rank files do not include. Consuming whitespace
# in fixed-size blocks gives the same matches, but keeps long runs from overflowing the regex engine.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:(?>\s{256})(?=\s\s))*\s+(?!\S)|\s+"
)

# Control characters and the UTF-8 lead bytes of Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_END_OF_TEXT_NAMES = ("<|endoftext|>", "<|end_of_text|>", "</s>", "<eos>", "[SEP]")


class Encoding(NamedTuple):
    """The token ``ids`` of a text and its *units* (pre-tokens), spans that no token can cross.

    Unit ``i`` begins at character ``unit_starts[i]`` and at token ``unit_tokens[i]``.
    """

    ids: list[int]
    unit_starts: list[int]
    unit_tokens: list[int]


class Encoder(ABC):
    """Base class for encoding text without BOS, EOS or padding tokens and without truncation.

    Attributes:
        size: The vocabulary size.
        end_of_text: The end-of-text token id, if the vocabulary has one.
        reach: How far, in characters, a chunk boundary can affect pre-tokenization.
    """

    size: int
    end_of_text: int | None
    reach = 4

    _token_bytes: np.ndarray | None = None
    _never_cut_before = _WHITESPACE_LEAD_BYTES

    @abstractmethod
    def _ids(self, text: str) -> Sequence[int]:
        """Return the underlying library's token ids for one text."""

    @abstractmethod
    def encode_with_offsets(self, text: str) -> Encoding:
        """Return the underlying library's token ids for one text, with its unit offsets."""

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        content, bounds = encode_utf8(texts)
        if self._token_bytes is None or not content:
            return self._encode_between(content, bounds)
        is_boundary = np.append(self._word_starts(content, bounds), True)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = split_at_offsets(content, word_bounds).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        offsets = encoded.offsets.take(np.searchsorted(word_bounds, bounds))
        return pa.LargeListArray.from_arrays(offsets, encoded.values)

    def _encode_between(
        self, content: bytes, bounds: Iterable[int]
    ) -> pa.LargeListArray:
        id_arrays = [
            np.asarray(self._ids(content[a:b].decode()), np.int32)
            for a, b in pairwise(bounds)
        ]
        ids = np.concatenate([np.empty(0, np.int32), *id_arrays])
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets([len(arr) for arr in id_arrays]), ids
        )

    def _word_starts(self, content: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return a byte mask of the spaces followed by a visible character in the same text.

        Byte-level pre-tokenization always starts a unit there and has no lookbehind, so the text
        between two such positions has the same ids in any context. Each distinct word is therefore
        encoded only once per batch.
        """
        data = np.frombuffer(content, np.uint8)
        is_visible = ~np.isin(np.arange(256), list(self._never_cut_before))
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = (data[:-1] == SPACE) & is_visible[data[1:]]
        is_start[bounds[bounds > 0] - 1] = False
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in batches, then split the ids per word using token byte lengths."""
        content, bounds = encode_utf8(words)
        is_batch_start = ~self._word_starts(content, bounds)[bounds[:-1]]
        is_batch_start[::1024] = True
        ids = self._encode_between(
            content, [*bounds[:-1][is_batch_start], len(content)]
        ).values
        token_starts = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(np.searchsorted(token_starts, bounds), ids)


class _HuggingFaceEncoder(Encoder):
    """Encoder for a ``tokenizers`` file. Special token strings in a text encode as those tokens."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer, pre_tokenizers

        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(content)
        vocab = self._library.get_vocab()
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.size = max(vocab.values()) + 1
        self.end_of_text = next(
            (vocab[name] for name in _END_OF_TEXT_NAMES if name in vocab), None
        )
        self.reach += max(map(len, added_tokens.values()), default=0)
        if _is_plain_byte_level(config) and vocab.keys() >= {
            *pre_tokenizers.ByteLevel.alphabet()
        }:
            id_to_token = {
                token_id: token for token, token_id in vocab.items()
            } | added_tokens
            self._token_bytes = np.array(
                [len(id_to_token.get(i, "")) for i in range(self.size)]
            )
            self._never_cut_before += bytes(token[0] for token in added_tokens.values())

    def _ids(self, text: str) -> Sequence[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_with_offsets(self, text: str) -> Encoding:
        encoded = self._library.encode(text, add_special_tokens=False)
        unit_tokens = np.flatnonzero(np.diff(encoded.word_ids, prepend=-1)).tolist()
        offsets = encoded.offsets
        return Encoding(encoded.ids, [offsets[i][0] for i in unit_tokens], unit_tokens)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class _TiktokenEncoder(Encoder):
    """Encoder for a ``tiktoken`` rank file.

    The file defines no special tokens, so the next unused id serves as the end-of-text token.
    """

    def __init__(self, content: bytes):
        import tiktoken

        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._library = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.end_of_text = max(ranks.values()) + 1
        self.size = self.end_of_text + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def _ids(self, text: str) -> Sequence[int]:
        return self._library.encode_to_numpy(text, disallowed_special=())

    def encode_with_offsets(self, text: str) -> Encoding:
        ids, content = self._ids(text), text.encode()
        starts = sizes_to_offsets(self._token_bytes[ids])
        unit_tokens = np.flatnonzero(
            self._word_starts(content, starts[-1:])[starts[:-1]]
        )
        byte_to_char = sizes_to_offsets(np.frombuffer(content, np.uint8) >> 6 != 0b10)
        return Encoding(
            ids.tolist(),
            byte_to_char[starts[unit_tokens]].tolist(),
            unit_tokens.tolist(),
        )


class _SentencePieceEncoder(Encoder):
    """Encoder for a ``sentencepiece`` model whose pieces contain a space only at the start."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._library.get_piece_size()
        self.end_of_text = (
            self._library.eos_id() if self._library.eos_id() >= 0 else None
        )

    def _ids(self, text: str) -> Sequence[int]:
        return self._library.encode(text)

    def encode_with_offsets(self, text: str) -> Encoding:
        encoded = self._library.encode(text, return_type="offset_mapping")
        space_offsets = {match.start() for match in re.finditer(r"(?<=\S) ", text)}
        units = {
            start: token_idx
            for token_idx, (start, end) in enumerate(encoded["offsets"])
            if start in space_offsets and end > start
        }
        return Encoding(list(encoded["ids"]), list(units), list(units.values()))


_ENCODERS = {
    ".json": _HuggingFaceEncoder,
    ".tiktoken": _TiktokenEncoder,
    ".model": _SentencePieceEncoder,
}


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, serialized with tasks so executors need no local copy."""

    kind: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a file by absolute path, or relative to ``folder`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(name)
        if path.suffix not in _ENCODERS:
            raise ValueError(
                f"{name} is none of these kinds of file: {', '.join(_ENCODERS)}"
            )
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.suffix, path.read_bytes())

    def batch_bytes(self) -> int:
        """Return the number of bytes of text to encode per batch.

        Larger batches deduplicate more words, but only the slowest library justifies the memory.
        """
        return (6 if self.kind == ".json" else 2) * 2**20

    def encoder(self) -> Encoder:
        """Build the encoder. Call this only once per task."""
        return _ENCODERS[self.kind](self.content)
