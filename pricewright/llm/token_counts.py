"""Counts byte-level BPE tokens exactly, skipping the merges for pre-tokens known to encode as a single token."""

import json
import re
from codecs import charmap_decode
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewright.llm.arrays import sum_segments
from pricewright.llm.batches import Columns, apply_text_udf, with_struct_fields
from pricewright.llm.tokens import Bytes
from pricewright.runtime.layout import repartition_if_small

# The leading bytes of all UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_LETTERS = set(ascii_letters.encode())
# UTF-8 encoded Latin-1 letters with an optional leading space. A match is always a single pre-token.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")

# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_CHARACTERS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_MAX_CACHED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_LENGTH = 40
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a tokenizer definition and the vocabulary entries verified to encode as a single token.

    Vocabulary membership is not enough: the merges may produce an entry's parts without ever producing the entry.
    """

    definition: str
    whole_tokens: frozenset[str]
    special_tokens: tuple[bytes, ...]

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``tokenizer.json``. Only the process that submits the job needs the file."""
        tokenizer = Tokenizer.from_file(str(path))
        definition = tokenizer.to_str()
        _validate_byte_level_bpe(json.loads(definition))
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        whole_tokens = frozenset(
            entry for entry in vocabulary if len(tokenizer.model.tokenize(entry)) == 1
        )
        special_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        return cls(
            definition,
            whole_tokens,
            tuple(sorted(special_tokens, key=len, reverse=True)),
        )

    def count(self, texts: pa.Array) -> Columns:
        """Split the texts at guaranteed pre-token boundaries, and count the tokens of each distinct segment once."""
        tokens = Bytes.split(texts)
        offsets = np.sort(
            np.append(
                self._certain_starts(tokens.raw[: tokens.bounds[-1]]), tokens.bounds
            ),
            kind="stable",
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens.raw)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        counts = np.fromiter(
            map(
                self._count_stretch, segments.dictionary.to_numpy(zero_copy_only=False)
            ),
            np.int64,
        )
        n_tokens = sum_segments(
            counts[segments.indices.to_numpy()], np.searchsorted(offsets, tokens.bounds)
        )
        return {"n_bytes": tokens.counts, "n_tokens": n_tokens}

    def _certain_starts(self, text: bytes) -> np.ndarray:
        """Return byte offsets outside special tokens where a pre-token starts regardless of context.

        These are spaces followed by non-whitespace, and ASCII characters that terminate a run of ASCII letters.
        """
        special_bytes = b"".join(self.special_tokens)

        def byte_mask(values: set[int]) -> np.ndarray:
            return np.frombuffer(
                text.translate(bytes(byte in values for byte in range(256))), bool
            )

        valid_after_space = set(range(256)) - {
            *_WHITESPACE_LEAD_BYTES,
            *(token[0] for token in self.special_tokens),
        }
        is_start = byte_mask({0x20})[:-1] & byte_mask(valid_after_space)[1:]
        is_start[1:] |= (
            byte_mask(_LETTERS)[:-2]
            & byte_mask(set(range(128)) - {*_LETTERS, *special_bytes})[1:-1]
        )
        return np.flatnonzero(is_start)

    @cached_property
    def _count_stretch(self) -> Callable[[bytes], int]:
        tokenizer = Tokenizer.from_str(self.definition)
        whole_tokens = self.whole_tokens
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = tokenizer.model.tokenize
        split_on_special_tokens = re.compile(
            b"|".join(map(re.escape, self.special_tokens)) or b"(?!)"
        ).split

        def count_pre_token(pre_token: str) -> int:
            return 1 if pre_token in whole_tokens else len(tokenize(pre_token))

        def count_segment(segment: bytes) -> int:
            parts = split_on_special_tokens(segment)
            total = len(parts) - 1
            for part in parts:
                if _LATIN_WORD.fullmatch(part):
                    total += count_pre_token(
                        charmap_decode(part, None, _BYTE_CHARACTERS)[0]
                    )
                else:
                    total += sum(
                        count_pre_token(pre_token)
                        for pre_token, _ in pre_tokenize(part.decode(errors="replace"))
                    )
            return total

        return _TokenCountCache(count_segment).__getitem__


class _TokenCountCache(dict):
    """Bounded cache of token counts for short segments."""

    def __init__(self, count: Callable[[bytes], int]):
        self._count = count

    def __missing__(self, segment: bytes) -> int:
        count = self._count(segment)
        if (
            len(segment) <= _MAX_CACHED_SEGMENT_LENGTH
            and len(self) < _MAX_CACHED_SEGMENTS
        ):
            self[segment] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` without a shuffle. Token counts match the ``tokenizers`` library.

    No tokens are added, and no truncation or padding is applied. A special token within a text counts as one token.
    Null text is treated as empty. Each row is counted independently, regardless of its length.
    """
    counter = TokenCounter.from_file(tokenizer_path)
    text = F.col("text").cast("binary")
    counts = apply_text_udf(
        counter.count, "n_bytes long, n_tokens long", text, batch_bytes=_BATCH_BYTES
    )
    return with_struct_fields(repartition_if_small(docs), counts)


def _validate_byte_level_bpe(definition: dict) -> None:
    """Require standard byte-level BPE on unmodified text, as segment boundaries are only guaranteed in that case."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_supported = (
        definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and (model["type"], model.get("dropout")) == ("BPE", None)
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without a normaliser, prefix space or stripping tokens is supported."
        )
