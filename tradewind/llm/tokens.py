"""Tokenize full documents with any tokenizer file supported by the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tradewind.llm.tasks import to_binary_array, lengths_to_offsets, iter_run_bounds

# Each text slice is dictionary-encoded with the entire word cache, so small slices are slow and large ones use more memory.
SLICE_BYTES = 2**22

_REMEMBERED_BYTES = 24 * 2**20
_BYTES_PER_CALL = 2**17

# Pipeline steps of lowercasing tokenizers whose tokens never cross whitespace or word boundaries.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id.

    Attributes:
        dtype: little-endian uint16 if every token id fits, otherwise uint32.
        plain_specials: whether special-token strings in a document are encoded as ordinary text.
    """

    definition: Broadcast[str]
    end_id: int
    dtype: np.dtype
    plain_specials: bool

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each. Return the flat token ids and per-text offsets."""
        ids, offsets = _get_encoder(self.definition.value, self.plain_specials).encode(
            texts.to_pylist()
        )
        pa.default_memory_pool().release_unused()
        return np.insert(
            ids.astype(self.dtype), offsets[1:], self.end_id
        ), offsets + np.arange(len(offsets))


def load_vocabulary(
    spark: SparkSession, path: str, end: int | str, plain_specials: bool = False
) -> Vocabulary:
    """Load and broadcast a tokenizer JSON file. ``end`` is the end-of-document token or its id.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    token_to_id = Tokenizer.from_str(definition).get_vocab()
    end_id = token_to_id[end] if isinstance(end, str) else end
    dtype = np.dtype("<u2" if max(end_id, *token_to_id.values()) < 2**16 else "<u4")
    return Vocabulary(
        spark.sparkContext.broadcast(definition), end_id, dtype, plain_specials
    )


class _TextEncoder:
    """Encoder that tokenizes every text in full, without a word cache."""

    def __init__(self, definition: str, plain_specials: bool):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.id_lists(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def id_lists(self, texts: list[bytes]) -> pa.ListArray:
        """Tokenize in small batches, because the tokenizer's output is about 100 times the size of its input."""
        batch_indices = (
            lengths_to_offsets([len(text) for text in texts])[:-1] // _BYTES_PER_CALL
        )
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for start, end in iter_run_bounds(batch_indices):
            strings = [text.decode(errors="replace") for text in texts[start:end]]
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids per word, producing the same ids as ``_TextEncoder`` many times faster."""

    def __init__(self, definition: str, plain_specials: bool):
        super().__init__(definition, plain_specials)
        self._words, self._ids = pa.array([], pa.binary()), self.id_lists([])

    @staticmethod
    def suits(config: dict) -> bool:
        return (
            (config.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config.get("pre_tokenizer") or {}).get("pretokenizers")
            == _WORD_SPLITTERS
            and not config["model"].get("dropout")
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"])
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_into_words(texts)
        # Dictionary indices are assigned in order of first appearance, so cached words keep their indices.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        num_cached = len(self._words)
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self.id_lists(self._words[num_cached:].to_pylist())]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that can be tokenized independently. Return the words and per-text offsets."""
    joined = b"".join(texts)
    data = np.frombuffer(joined + b" ", np.uint8).copy()
    if b"<|" not in joined:
        # Skip lowercasing where it could create a special token or change how a letter composes with a combining mark.
        data[np.flatnonzero((data[:-1] - ord("A") < 26) & (data[1:] < 128))] += ord(
            "a"
        ) - ord("A")
    is_word_start = (data == ord(" ")) | (data == ord("\n"))
    is_word_start[1:] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & (
        data[:-1] - ord("a") < 26
    )
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, plain_specials: bool) -> _TextEncoder:
    """Return the per-process encoder, reused across tasks. Parallelism is off because each task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder_cls = (
        _WordEncoder if _WordEncoder.suits(json.loads(definition)) else _TextEncoder
    )
    return encoder_cls(definition, plain_specials)
