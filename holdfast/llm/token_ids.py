"""Token id serialisation for training shards: contiguous little-endian unsigned 32-bit integers."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence

import pyarrow as pa

from holdfast.llm.batches import from_buffers, to_buffers
from holdfast.llm.pretokens import Cache, PreTokens

ID_TYPE = "<u4"
ID_BYTES = 4


def packed(ids: Sequence[int]) -> bytes:
    """Pack token ids into little-endian uint32 bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts by splitting them with ``pre_tokenize`` and calling ``encode`` on uncached pre-tokens."""

    def __init__(
        self,
        pre_tokenize: Callable[[pa.Array], PreTokens],
        encode: Callable[[list[str]], list[bytes]],
    ):
        self._cut = pre_tokenize
        self._cache = Cache(encode, pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        pre_tokens = self._cut(texts)
        data, offsets = to_buffers(
            self._cache(pre_tokens.distinct).take(pre_tokens.codes)
        )
        return from_buffers(data, offsets[pre_tokens.borders])
