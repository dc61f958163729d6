"""Byte-level BPE tokenizer that uses a published rank file and encodes each distinct word once per batch."""

from __future__ import annotations

import base64
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from ledgerloom.llm.arrays import (
    to_binary_column,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for the rank files: contractions, letters, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary(NamedTuple):
    """Token-to-id mapping. The id after the highest rank is the end-of-text token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``.tiktoken`` rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> str:
        return "<u2" if self.end_of_text < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class BatchEncoder:
    """Encoder that produces the same ids as tiktoken but runs BPE only once per distinct word in a batch.

    No token spans a space between two non-whitespace characters. A text can therefore be split
    before every such space, and the pieces can be encoded independently and in any order.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._encode = vocabulary.encoding().encode_to_numpy
        self._end_of_text = vocabulary.end_of_text
        self._dtype = vocabulary.dtype
        self._token_bytes = np.zeros(self._end_of_text, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end-of-text id after each text, and the per-text offsets."""
        data, text_offsets = to_byte_buffer(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        splits_before = np.searchsorted(split_points, text_offsets)
        first_pieces = splits_before + np.arange(len(splits_before))
        pieces = to_binary_column(
            data, np.insert(split_points, splits_before, text_offsets)
        ).dictionary_encode()
        piece_ids = pieces.indices.to_numpy()
        is_boundary = np.zeros(len(pieces.dictionary), bool)
        is_boundary[piece_ids[first_pieces[:-1]]] = is_boundary[
            piece_ids[first_pieces[1:] - 1]
        ] = True
        tokens, starts, counts = self._encode_distinct(pieces.dictionary, is_boundary)
        offsets = lengths_to_offsets(counts[piece_ids])[first_pieces]
        token_ids = np.insert(
            tokens[concat_ranges(starts[piece_ids], counts[piece_ids])],
            offsets[1:],
            self._end_of_text,
        )
        return token_ids, offsets + np.arange(len(offsets))

    def _encode_distinct(
        self, pieces: pa.Array, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode interior pieces in one call. Boundary pieces, which start or end a text, need one call each."""
        order = np.argsort(is_boundary, kind="stable")
        interior = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, int((~is_boundary).sum())], pieces.filter(~is_boundary)
            ),
            b"",
        )
        chunks = interior.to_pylist() + pieces.filter(is_boundary).to_pylist()
        tokens = np.concatenate(
            [self._encode(chunk.decode(), disallowed_special=()) for chunk in chunks]
        )
        byte_offsets = lengths_to_offsets(pc.binary_length(pieces).to_numpy()[order])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[tokens]), byte_offsets
        )
        inverse_order = np.argsort(order)
        return (
            tokens.astype(self._dtype),
            token_offsets[inverse_order],
            np.diff(token_offsets)[inverse_order],
        )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of interior spaces whose neighbours are guaranteed not to be whitespace."""
    # Possible first and last bytes of a UTF-8 whitespace character.
    may_start_whitespace, may_end_whitespace = np.zeros((2, 256), bool)
    may_start_whitespace[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
    may_end_whitespace[
        [*range(0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
    ] = True
    is_space = np.append(data == ord(" "), False)
    is_space[text_offsets] = is_space[text_offsets - 1] = False
    spaces = np.flatnonzero(is_space)
    return spaces[
        ~may_end_whitespace[data[spaces - 1]] & ~may_start_whitespace[data[spaces + 1]]
    ]
