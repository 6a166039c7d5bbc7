"""Tokenizer files: ``.json`` for the tokenizers library and ``.model`` for SentencePiece.

Files are read on the driver and broadcast, so executors need no local copy. Pre-tokens are encoded independently
of their context, so tokenizers whose output depends on that context are rejected.
"""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from itertools import chain, product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm.pretokens import PreTokens

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Detects whether a tokenizer strips, collapses or inserts whitespace.
_PROBE_TEXT = "  One of the  words,\tand\n\n  it's 42 more.\nNew York is "
# Exclude the apostrophe because some tokenizers do not split contractions.
_PUNCTUATION = string.punctuation.replace("'", "")
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
# Matches tokenizer rules with three or more consecutive letters, which the letter-pair probe cannot cover.
_LITERAL_WORD_PATTERN = re.compile(
    rf'"(?:Regex|String)": "(?:[^"\\]|\\.)*?[{_LETTERS}]{{3}}'
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Resolve ``name`` against ``folder``, which defaults to ``$TOKENIZER_DIR``. Absolute paths ignore the folder."""
    return str(Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name))


class JsonVocabulary:
    """A tokenizer from the tokenizers library that does not truncate, pad or add special tokens.

    Normalisation and pre-tokenization cost more than the model itself. A *plain* pre-token (a single word of Latin-1
    letters) therefore uses a translation table instead, provided a probe confirms that the rules apply per character.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._normaliser, self._splitter = (
            self.tokenizer.normalizer,
            self.tokenizer.pre_tokenizer,
        )
        self._added = list(self.tokenizer.get_added_tokens_decoder().values())
        self._spellings = {
            ord(character): "".join(self.words(character))
            for character in f" \n{_LETTERS}"
        }
        self._is_plain = re.compile(self._plain_pattern(json.loads(content))).fullmatch
        self._marks = "".join(filter(self._is_kept_apart, _PUNCTUATION)).encode()

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts before spaces, newlines and any punctuation that this tokenizer treats as a boundary."""
        return PreTokens.of(texts, b" \n", self._marks)

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text into the model's input words, assuming it contains no added tokens."""
        text = self._normaliser.normalize_str(text) if self._normaliser else text
        return (
            [word for word, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )

    def plain_word(self, pre_token: str) -> str | None:
        """Return the single word that :meth:`words` would produce, or None if the pre-token is not plain."""
        return (
            pre_token.translate(self._spellings) if self._is_plain(pre_token) else None
        )

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token IDs for each pre-token."""
        words = list(map(self.plain_word, pre_tokens))
        tokenize = self.tokenizer.model.tokenize
        fallback_ids = iter(
            self._encode_each(
                [text for text, word in zip(pre_tokens, words, strict=True) if not word]
            )
        )
        return [
            [token.id for token in tokenize(word)] if word else next(fallback_ids)
            for word in words
        ]

    def encode_whole(self, text: str) -> list[int]:
        """Return the token IDs for a full text without splitting it first."""
        return self._encode_each([text])[0]

    def has_phrases(self) -> bool:
        """Return whether any added token spans multiple words or consumes trailing whitespace."""
        return any(
            token.rstrip or len(token.content.split()) > 1 for token in self._added
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoded.ids
            for encoded in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _plain_pattern(self, config: dict) -> str:
        rules = json.dumps(
            [config["normalizer"], config["pre_tokenizer"]], ensure_ascii=False
        )
        if _LITERAL_WORD_PATTERN.search(rules) or any(
            not token.content.strip(f" \n{_LETTERS}") for token in self._added
        ):
            return "(?!)"
        letter_pairs = "".join(chain(*product(_LETTERS, repeat=2)))
        probes = {prefix: prefix + letter_pairs for prefix in (" ", "\n", "")}
        prefixes = [
            prefix
            for prefix, probe in probes.items()
            if self.words(probe) == [probe.translate(self._spellings)]
        ]
        return f"(?:{'|'.join(prefixes or ['(?!)'])})[{_LETTERS}]++"

    def _is_kept_apart(self, char: str) -> bool:
        if any(char in token.content for token in self._added):
            return False
        return all(
            self.words(f"a{suffix}") == self.words("a") + self.words(suffix)
            for suffix in (char, f"{char}a")
        )


class SentencePieceVocabulary:
    """A SentencePiece model that prepends a space to each text and adds no BOS or EOS tokens."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Prepend a space to non-empty texts, as the model would, then split before spaces."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        return PreTokens.of(prefixed_texts, b" ")

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token IDs for each pre-token. The model restores the leading space, except on empty input."""
        encoded = self._model.encode(
            [pre_token[1:] for pre_token in pre_tokens], num_threads=1
        )
        return [ids or [self._model.piece_to_id("▁")] for ids in encoded]

    def encode_whole(self, text: str) -> list[int]:
        """Return the token IDs for a full text without splitting it first."""
        return self._model.encode(text)

    def has_phrases(self) -> bool:
        """Return whether any token spans the whitespace after a word."""
        return any(
            "▁" in piece.lstrip("▁")
            for piece in self._model.id_to_piece(list(range(len(self._model))))
        )


@dataclass(frozen=True)
class TokenizerFile:
    """A serialised tokenizer that can be sent to executors."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a local tokenizer file and validate that its tokens do not cross pre-token boundaries."""
        tokenizer_file = cls(Path(path).read_bytes(), Path(path).suffix == ".json")
        vocabulary = tokenizer_file.load()
        pre_tokens = vocabulary.pre_tokens(pa.array([_PROBE_TEXT]))
        ids_per_pre_token = vocabulary.encode(
            pre_tokens.distinct.take(pre_tokens.codes).to_pylist()
        )
        if vocabulary.has_phrases() or list(
            chain(*ids_per_pre_token)
        ) != vocabulary.encode_whole(_PROBE_TEXT):
            raise ValueError(f"the tokens of {path} depend on neighbouring words")
        return tokenizer_file

    def load(self) -> JsonVocabulary | SentencePieceVocabulary:
        """Deserialise the tokenizer."""
        return (
            JsonVocabulary(self.content)
            if self.is_json
            else SentencePieceVocabulary(self.content)
        )
