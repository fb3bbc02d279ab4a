"""Byte-level BPE tokenizer that supports encoding and decoding text in chunks."""

import json
import os
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup tables flagging the bytes that can occur in whitespace and non-whitespace characters.
_MAYBE_WHITESPACE = bytes(byte > 0x7F or bytes([byte]).isspace() for byte in range(256))
_MAYBE_NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_LONG_RUN = b"\1" * 2000


class ByteLevelBpe:
    """Tokenizer loaded from a `tokenizers` JSON file, by default the one in `$TOKENIZER_DIR`.

    Stores the file contents so it can be broadcast to executors that do not have the file.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = file.read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not (
            _can_split_on_whitespace(config) and _merges_in_id_order(config["model"])
        ):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every token ID."""
        return np.min_scalar_type(len(self.token_bytes) - 1)

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The raw bytes of each token, indexed by token ID."""
        vocabulary = self._library.get_vocab()
        char_to_byte = _byte_alphabet()
        id_to_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            byte_values = [char_to_byte.get(char) for char in token]
            id_to_bytes[token_id] = (
                token.encode() if None in byte_values else bytes(byte_values)
            )
        return id_to_bytes

    def encode(self, text: bytes) -> np.ndarray:
        """Encode text to the same IDs as the `tokenizers` library, without adding special tokens.

        Uses tiktoken, which applies the same merges several times faster. Falls back to `tokenizers`
        if the text contains an added token, or a run long enough to stall tiktoken or overflow its
        stack.
        """
        decoded = text.decode(errors="replace")
        has_long_run = any(
            _LONG_RUN in text.translate(table)
            for table in (_MAYBE_WHITESPACE, _MAYBE_NON_WHITESPACE)
        )
        if has_long_run or any(token in decoded for token in self._added_tokens):
            ids = self._library.encode(decoded, add_special_tokens=False).ids
        else:
            ids = self._by_rank.encode_ordinary(decoded)
        return np.array(ids, self.id_type)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs, skipping unknown IDs and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.token_bytes)
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        end_offsets = pc.list_value_length(ids).fill_null(0).to_numpy().cumsum()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), tokens), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def sure_breaks(self, ids: np.ndarray) -> np.ndarray:
        """Return the token boundaries shared by every encoding of the text, including both ends.

        `SPLIT_PATTERN` always splits where whitespace follows non-whitespace, regardless of context.
        """
        ends_with_non_space, starts_with_space = self._edges
        inner_boundaries = (
            np.flatnonzero(ends_with_non_space[ids[:-1]] & starts_with_space[ids[1:]])
            + 1
        )
        return np.concatenate([[0], inner_boundaries, [len(ids)]])

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        added_tokens = self._library.get_added_tokens_decoder()
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.token_bytes)
            if token and token_id not in added_tokens
        }
        return tiktoken.Encoding(
            "by_rank", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.token_bytes, b""], pa.binary())

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        last_chars = [token.decode(errors="replace")[-1:] for token in self.token_bytes]
        ends_with_non_space = [
            char not in "\ufffd" and not char.isspace() for char in last_chars
        ]
        return np.array(ends_with_non_space), np.array(
            [token[:1].isspace() for token in self.token_bytes]
        )


def _merges_in_id_order(model: dict) -> bool:
    """Check that token IDs increase with merge rank, as they do after BPE training."""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = [model["vocab"]["".join(pair)] for pair in pairs]
    return all(prev_id < next_id for prev_id, next_id in pairwise(ids))


def _can_split_on_whitespace(config: dict) -> bool:
    """Check that no tokenizer setting makes a word's token IDs depend on adjacent words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level BPE.

    Printable Latin-1 bytes represent themselves; the rest use code points from U+0100 upwards.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }
