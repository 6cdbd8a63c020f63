"""Batch text encoding with a `tokenizers` file.

In byte-level BPE, a token never spans the boundary at the space or newline before a word, or the boundary from
letters to punctuation. Texts are split at those boundaries so that each worker can tokenize a word once and cache
the result. The ids are identical to those from encoding whole texts, which is the fallback for other tokenizer types.
"""

import json
import os
import string
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from plinth.errors import SettingsError
from plinth.llm.arrays import to_binary_array, flatten_bytes, splitmix64

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker cache capacity in words and token ids. A cache key is the word's zero-padded bytes plus its length.
_MEMORY_WORDS = 2**21
_MAX_CACHED_IDS = 2**23
_KEY_BYTES = 24
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_SLOT_BITS = 23

# Byte role flags: unambiguous word start, letter, punctuation, space, newline.
_LEAD, _LETTER, _MARK, _SPACE, _BREAK = (1 << bit for bit in range(5))

# Lead bytes of UTF-8 encoded whitespace characters.
_WHITESPACE_LEAD_BYTES = {*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3}

# Words that the pre-tokenizer would not split further: Latin letters with an optional leading space.
_SIMPLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE_BYTES] = 0x100 + np.arange(len(_UNPRINTABLE_BYTES))


class Encoder:
    """A serializable tokenizer wrapper for use in Spark tasks. Create one with `load_encoder`."""

    def __init__(self, broadcast: Broadcast, byte_roles: bytes | None):
        self._shared = broadcast
        self._byte_roles = byte_roles

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened uint32 token ids, with `end_id` appended to each text, and the per-text offsets."""
        # Workers reuse a broadcast value across tasks, so the tokenizer and cache stored in it are reused too.
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state.update(
                tokenizer=Tokenizer.from_str(worker_state["definition"]),
                memory=_WordCache(0, 0),
            )
        if self._byte_roles is None:
            ids, offsets = _encode_texts(worker_state["tokenizer"], texts.fill_null(""))
        else:
            data, text_offsets = flatten_bytes(texts)
            split_points = self._cuts(data, text_offsets)
            if not worker_state["memory"].has_room(len(split_points), len(data)):
                worker_state["memory"] = _WordCache(
                    max(_MEMORY_WORDS, len(split_points)),
                    max(_MAX_CACHED_IDS, len(data)),
                )
            ids, word_offsets = worker_state["memory"].encode(
                worker_state["tokenizer"], data, split_points
            )
            offsets = word_offsets[np.searchsorted(split_points, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed to be token boundaries."""
        roles = np.frombuffer(data.tobytes().translate(self._byte_roles), np.uint8)
        lookahead_roles = np.append(roles, np.uint8(0))
        lookahead_roles[text_offsets] = 0

        def match_role_pair(role: int, next_role: int) -> np.ndarray:
            return (
                (roles & role) | (lookahead_roles[1:] & next_role)
            ) == role | next_role

        line_starts = match_role_pair(_BREAK, _LEAD)
        is_boundary = np.append(match_role_pair(_SPACE, _LEAD) | line_starts, True)
        is_boundary[1:] |= match_role_pair(_LETTER, _MARK) | line_starts
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


class _WordCache:
    """An append-only cache of words and their token ids. Each hash slot points to its most recently added word."""

    def __init__(self, words: int, ids: int):
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._keys = np.zeros((words, _KEY_BYTES // 8), np.uint64)
        self._byte_offsets = np.zeros(words + 1, np.int64)
        self._ids = np.zeros(ids, "<u4")
        self._count = 0

    def has_room(self, words: int, ids: int) -> bool:
        return self._count + words <= len(self._keys) and self._byte_offsets[
            self._count
        ] // 4 + ids <= len(self._ids)

    def encode(
        self, tokenizer: Tokenizer, data: np.ndarray, split_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for the words between split points. Words too long for a key always miss."""
        lengths = np.minimum(np.diff(split_points), _KEY_BYTES)
        windows = np.ndarray(
            len(data) + 1,
            f"V{_KEY_BYTES}",
            data.tobytes() + bytes(_KEY_BYTES),
            strides=(1,),
        )
        keys = windows[split_points[:-1]].view(np.uint64).reshape(
            -1, _KEY_BYTES // 8
        ) & _KEY_MASKS.take(lengths, 0)
        keys.view(np.uint8)[:, -1] = lengths
        hashes = reduce(lambda acc, key_part: splitmix64(acc + key_part), keys.T, 0)
        slots = (hashes >> (64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots[slots]
        key_diffs = reduce(np.bitwise_or, (self._keys.take(entries, 0) ^ keys).T)

        cache_misses = np.flatnonzero((key_diffs != 0) | (lengths == _KEY_BYTES))
        words = to_binary_array(data, split_points).take(cache_misses).cast(pa.string())
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for mask, encode_fn in (
            (is_simple, _encode_simple_words),
            (~is_simple, _encode_texts),
        ):
            new_words = words.filter(mask).dictionary_encode()
            indices = cache_misses[mask]
            self._slots[slots[indices]] = entries[indices] = (
                self._count + new_words.indices.to_numpy()
            )
            self._keys[entries[indices]] = keys[indices]
            self._append(*encode_fn(tokenizer, new_words.dictionary))

        buffers = [None, pa.py_buffer(self._byte_offsets), pa.py_buffer(self._ids)]
        ids, byte_offsets = flatten_bytes(
            pa.Array.from_buffers(pa.large_binary(), self._count, buffers).take(entries)
        )
        return ids.view("<u4"), byte_offsets // 4

    def _append(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        n_cached_ids = self._byte_offsets[self._count] // 4
        self._ids[n_cached_ids : n_cached_ids + len(ids)] = ids
        self._byte_offsets[self._count : self._count + len(offsets)] = 4 * (
            n_cached_ids + offsets
        )
        self._count += len(offsets) - 1


def load_encoder(spark: SparkSession, path: str | None = None) -> Encoder:
    """Load a tokenizer file on the driver and broadcast it. Defaults to DEFAULT_TOKENIZER in $TOKENIZER_DIR.

    No special tokens are added. One that appears literally in a text is encoded as its id, the library's default.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingsError("name a tokenizer file, or set TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    return Encoder(
        spark.sparkContext.broadcast({"definition": json.dumps(config)}),
        _byte_roles(config),
    )


def _byte_roles(config: dict) -> bytes | None:
    """Return role flags per byte, chosen so that no split touches an added token, or None if splitting is unsafe."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    reserved_chars = set("".join(token["content"] for token in added_tokens))
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not (
            reserved_chars & set(" \n")
            or any(token["content"].isalpha() for token in added_tokens)
        )
    )
    if not is_splittable:
        return None
    non_start_bytes = _WHITESPACE_LEAD_BYTES | {
        token["content"].encode()[0] for token in added_tokens
    }
    role_chars = {
        _LETTER: string.ascii_letters,
        _MARK: set(string.punctuation) - reserved_chars,
        _SPACE: " ",
        _BREAK: "\n",
    }
    return bytes(
        _LEAD * (byte not in non_start_bytes)
        + sum(role for role, chars in role_chars.items() if chr(byte) in chars)
        for byte in range(256)
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return _flatten_token_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )


def _encode_simple_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode simple words directly with the tokenizer's model, at a third of the cost of the full pipeline."""
    data, offsets = flatten_bytes(words)
    chars = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
    tokenize = tokenizer.model.tokenize
    return _flatten_token_ids(
        [token.id for token in tokenize(chars[start:stop])]
        for start, stop in pairwise(offsets.tolist())
    )


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = [], [0]
    for sequence in sequences:
        ids += sequence
        offsets.append(len(ids))
    return np.array(ids, "<u4"), np.array(offsets)
