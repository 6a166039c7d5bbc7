"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

Text is split into words by the file's own normaliser and pre-tokenizer, so that their Unicode tables apply.
This module implements merging and decoding. Both encoding and decoding are map-only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    Columns,
    lengths_to_offsets,
    broadcast,
    select_id_and_text,
    to_buffers,
    map_slices,
    cache_per_worker,
)
from holdfast.llm.token_ids import ID_BYTES, ID_TYPE, TextEncoder, packed
from holdfast.llm.vocabularies import JsonVocabulary, TokenizerFile

# Maps each mergeable pair of token ids to its (rank, merged id).
MergeTable = Mapping[tuple[int, int], tuple[int, int]]

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
# LRU cache size and maximum cached word length. Pre-tokens that differ in case or punctuation share cached words.
_REMEMBERED_WORDS, _SHORT_WORD = 1 << 17, 32
_NO_SYMBOL = -1


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize each document's full text and return its ``doc_id`` and packed token ``ids``.

    Returns one row per input row, including rows with a duplicate or null ``doc_id``. No special tokens are added,
    but any that appear literally in the text are encoded. Null or empty text produces no token ids.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_text_encoder, _load_tokenizer_file(tokenizer)
    )

    def encode_slice(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "ids": get_encoder()(batch["text"])}

    return map_slices(select_id_and_text(docs), encode_slice, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return each row's ``doc_id``, packed ``ids`` and decoded ``text``, including special tokens.

    Null ``ids`` are treated as empty, and out-of-vocabulary ids are skipped. A byte-level decoder restores the
    original text. If the file defines no decoder, the token strings are joined with spaces.
    """
    get_decoder = broadcast(
        encoded.sparkSession,
        _TokenDecoder(json.loads(_load_tokenizer_file(tokenizer).content)),
    )

    def decode_slice(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": batch["ids"],
            "text": get_decoder().texts(batch["ids"]),
        }

    rows = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_slices(
        rows, decode_slice, "doc_id long, ids binary, text string", sized_by="ids"
    )


def apply_merges(symbols: list[int], merges: MergeTable) -> list[int]:
    """Apply merges to a word in O(n log n) time, lowest rank first and leftmost on ties.

    The symbols form a doubly linked list with one sentinel shared by both ends. Each heap entry points to the
    left symbol of a pair, and is stale if that position no longer holds a pair of the entry's rank.
    """
    n_symbols, get_merge = len(symbols), merges.get
    symbols = [*symbols, _NO_SYMBOL]
    prev_index = list(range(-1, n_symbols))
    next_index = list(range(1, n_symbols + 2))
    heap = [
        (merge[0], i)
        for i in range(n_symbols - 1)
        if (merge := get_merge((symbols[i], symbols[i + 1])))
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        merge = get_merge((symbols[left], symbols[right]))
        if merge is None or merge[0] != rank:
            continue
        symbol, preceding, following = merge[1], prev_index[left], next_index[right]
        symbols[left], symbols[right] = symbol, _NO_SYMBOL
        next_index[left], prev_index[following] = following, left
        if merge := get_merge((symbols[preceding], symbol)):
            heappush(heap, (merge[0], preceding))
        if merge := get_merge((symbol, symbols[following])):
            heappush(heap, (merge[0], left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


def _load_tokenizer_file(path: str) -> TokenizerFile:
    file = TokenizerFile.read(path)
    model = json.loads(file.content)["model"] if file.is_json else {}
    if model.get("type") != "BPE" or any(
        model.get(option) for option in _UNSUPPORTED_OPTIONS
    ):
        raise ValueError(
            f"{path} must be a BPE file that uses none of {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    return file


def _build_text_encoder(file: TokenizerFile) -> TextEncoder:
    config = json.loads(file.content)
    model = config["model"]
    vocab = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {
        (vocab[left], vocab[right]): (rank, vocab[left + right])
        for rank, (left, right) in enumerate(pairs)
    }
    special_tokens = {
        token["content"]: packed([token["id"]]) for token in config["added_tokens"]
    }
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    split_on_special_tokens = re.compile(f"({special_pattern or '(?!)'})").split
    pre_tokenizer = JsonVocabulary(
        json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}}).encode()
    )

    def encode_word(word: str) -> bytes:
        symbols = [*word[:-1], word[-1] + word_suffix]
        return packed(
            apply_merges(
                [vocab[symbol] for symbol in symbols if symbol in vocab], merges
            )
        )

    encode_cached = lru_cache(_REMEMBERED_WORDS)(encode_word)

    def encode_part(part: str) -> bytes:
        if part in special_tokens:
            return special_tokens[part]
        words = pre_tokenizer.words(part)
        return b"".join(
            [
                encode_cached(word) if len(word) <= _SHORT_WORD else encode_word(word)
                for word in words
                if word
            ]
        )

    def encode_pre_token(pre_token: str) -> bytes:
        word = pre_tokenizer.plain_word(pre_token)
        if word and len(word) <= _SHORT_WORD:
            return encode_cached(word)
        return b"".join(map(encode_part, split_on_special_tokens(pre_token)))

    return TextEncoder(
        pre_tokenizer.pre_tokens,
        lambda cache_misses: list(map(encode_pre_token, cache_misses)),
    )


class _TokenDecoder:
    def __init__(self, config: dict):
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder_type} decoder is not supported")
        self._is_byte_level = decoder_type is not None
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        char_to_byte = _byte_alphabet() if self._is_byte_level else {}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        # The last entry is a null sentinel for all ids beyond the vocabulary.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.binary(),
        )

    def texts(self, ids: pa.Array) -> pa.Array:
        data, offsets = to_buffers(ids)
        tokens = self._spellings.take(
            np.minimum(data.view(ID_TYPE), len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            offsets // ID_BYTES
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b"" if self._is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to its byte. Printable non-space bytes represent themselves."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    return printable | {chr(256 + i): byte for i, byte in enumerate(unprintable)}
