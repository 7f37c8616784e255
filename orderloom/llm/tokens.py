"""Tokenize whole documents using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
import zlib
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from orderloom.llm.arrays import (
    to_list_array,
    whitespace_mask,
    sizes_to_offsets,
    concat_ranges,
)
from orderloom.llm.tasks import Columns, select_id_and_text, map_slices
from orderloom.llm.word_memory import NO_ID, WordCache

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORDS_PER_LINE = 100
# Encoding uses about 50 bytes of working memory per byte of text.
TOKEN_SLICE_BYTES = 1 << 18

# Word-level tokenizers lowercase the text, split it with this pattern and drop the whitespace,
# so no token depends on a neighbouring word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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


class Encoder:
    """Encodes each text to exactly the ids the tokenizer would produce, followed by ``end_id``.

    A word-level tokenizer is only called for words missing from a per-process cache, which is
    several times faster. Any other tokenizer is called on the full texts.
    """

    def __init__(self, definition: str, end_id: int):
        self.definition = definition
        self.end_id = end_id
        self.word_level = _is_word_level(json.loads(definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates only one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        return np.isin(
            np.arange(NO_ID),
            [vocab[token] for token in vocab if token.endswith(suffix)],
        )

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        ids, offsets = (
            self._by_word(texts) if self.word_level else self._directly(texts)
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _directly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), sizes_to_offsets(
            [*map(len, id_lists)]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Special tokens are matched before lowercasing, so preserve case if a text may have one.
        normalized = [
            t if b"<|" in t else t.lower() for t in texts.cast(pa.binary()).to_pylist()
        ]
        data = np.frombuffer(b" ".join([b"", *normalized, b""]), np.uint8)
        starts, ends = _word_boundaries(data)
        ids, offsets = self._memory.ids(data, starts, ends - starts, self._encode_words)
        return (
            ids,
            offsets[
                np.searchsorted(
                    starts, sizes_to_offsets([len(text) + 1 for text in normalized])
                )
            ],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_directly``, but batch alphabetic words into lines and split ids at word ends."""
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_words = words.filter(is_alpha)
        lines = to_list_array(
            alpha_words,
            np.append(np.arange(0, len(alpha_words), WORDS_PER_LINE), len(alpha_words)),
        )
        ids, _ = self._directly(pc.binary_join(lines, " "))
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(alpha_words):
            # A few letters normalize to a letter plus a combining mark, splitting the word in two.
            return self._directly(words)
        other_ids, other_offsets = self._directly(words.filter(~is_alpha))
        offsets = np.concatenate([[0], word_ends, len(ids) + other_offsets[1:]])
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_words) + np.cumsum(~is_alpha)
            )
            - 1
        )
        counts = np.diff(offsets)[indices]
        return np.append(ids, other_ids)[
            concat_ranges(offsets[indices], counts)
        ], sizes_to_offsets(counts)


def _is_word_level(definition: dict) -> bool:
    steps = [
        *(definition["normalizer"] or {}).get("normalizers", []),
        *(definition["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        steps == _WORD_LEVEL_STEPS
        and bool(model.get("end_of_word_suffix"))
        and not model.get("dropout")
        and len(model["vocab"]) + len(added_tokens) < NO_ID
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"]) for token in added_tokens
        )
        and not any(token["single_word"] for token in added_tokens)
    )


def _word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word.

    Splits only where the tokenizer is guaranteed to: at whitespace, and between a letter and a
    following digit or punctuation mark.
    """
    is_space = whitespace_mask(data)
    is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    is_digit_or_punct = (data > ord(" ")) & (data < ord("A"))
    is_boundary = is_letter[:-1] & is_digit_or_punct[1:]
    starts = np.flatnonzero(is_boundary | (is_space[:-1] & ~is_space[1:])) + 1
    return starts, np.flatnonzero(is_boundary | (~is_space[:-1] & is_space[1:])) + 1


def broadcast_encoder(
    spark: SparkSession, end_id: int, tokenizer_file: str | None
) -> Broadcast:
    """Broadcast an :class:`Encoder`. By default the file is loaded from ``$TOKENIZER_DIR``."""
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give a tokenizer file, or set TOKENIZER_DIR to the folder with it"
            )
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )


def checksums(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each segment of ids as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<i4", copy=False)
    return [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())]


def tokenize(
    docs: DataFrame, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, preserving row order.

    ``end_id`` is the only special token added. A null or empty text encodes to just ``end_id``.
    """
    encoder = broadcast_encoder(docs.sparkSession, end_id, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.encode(batch["text"])
        id_lists = to_list_array(ids, offsets)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": id_lists,
        }

    schema = "doc_id bigint, n_tokens bigint, ids array<int>"
    return map_slices(select_id_and_text(docs), encode_batch, schema, TOKEN_SLICE_BYTES)
