import hashlib
import json
import random
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from holdfast.llm import bpe, jobs
from holdfast.llm.pretokens import Cache
from holdfast.llm.token_counts import count_tokens, build_token_count_table
from holdfast.llm.token_ids import packed
from holdfast.llm.vocabularies import TokenizerFile, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    collect_by_key,
    get_physical_plan,
    read_input,
    collect_records,
    get_data_dir,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"


def texts() -> list[str | None]:
    rng = random.Random(1)
    parts = [
        *"    \n\n\t\r\xa0 \x85▁'.,;!$_-<|1sAßÉ×İé́中🙂",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    return [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5_000),
        *("".join(rng.choices(parts, k=12)) for _ in range(2_000)),
    ]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [jobs.PIECE_TOKENIZER, jobs.WORD_TOKENIZER, BYTE_TOKENIZER]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    docs_df = create_documents_df(spark, texts())
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        docs_df,
        resolve_tokenizer_path(name),
        build_token_count_table(docs_df, resolve_tokenizer_path(name), entries=50),
    )
    assert [
        (row["n_bytes"], row["n_tokens"])
        for row in collect_records(counts_df, "doc_id")
    ] == [(len((text or "").encode()), len(encode(text or ""))) for text in texts()]


def test_count_table_contains_most_frequent_pre_tokens_across_partitions(spark):
    docs_df = create_documents_df(
        spark, [f"unbelievably the the word{index}" for index in range(80)]
    ).repartition(40)
    count_table = build_token_count_table(
        docs_df, resolve_tokenizer_path(jobs.PIECE_TOKENIZER), entries=2
    )
    assert count_table.keys.to_pylist() == [" the", " unbelievably"]
    assert count_table.values.to_pylist() == [
        1,
        len(load_reference_encoder(jobs.PIECE_TOKENIZER)("unbelievably")),
    ]


def test_encode_preserves_boundaries_when_pre_token_splits_into_multiple_words():
    vocabulary = TokenizerFile.read(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).load()
    words = [f" {word.strip('.,')}" for word in generate_text(3, 300).split()]
    words[100] = "\nİstanbul"
    assert vocabulary.encode(words) == list(
        map(load_reference_encoder(jobs.WORD_TOKENIZER), words)
    )


@pytest.mark.parametrize(
    ("name", "leads"),
    [(jobs.WORD_TOKENIZER, ("", " ", "\n")), (BYTE_TOKENIZER, ("", " "))],
)
def test_plain_word_fast_path_matches_reference_tokenizer(name, leads):
    vocabulary = TokenizerFile.read(resolve_tokenizer_path(name)).load()
    for pre_token in (
        prefix + word
        for prefix in leads
        for word in ("a", "Straße", "ÉTÉ", "señorÿ", "camelCase")
    ):
        assert [vocabulary.plain_word(pre_token)] == vocabulary.words(pre_token)
    assert not any(
        map(
            vocabulary.plain_word,
            ["", " ", "  two", " it's", " a1", " a×b", " İ", " a\n"],
        )
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ou", "o")
        ),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("colour", "hue")
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Split(Regex("[A-Z ]"), "isolated"),
        ),
        lambda tokenizer: tokenizer.add_tokens(["lour"]),
    ],
)
def test_plain_word_fast_path_is_disabled_for_context_dependent_rules(change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    change(tokenizer)
    vocabulary = TokenizerFile(tokenizer.to_str().encode(), is_json=True).load()
    assert vocabulary.plain_word(" colourWheel") is None
    assert vocabulary.encode([" colourWheel"]) == [tokenizer.encode(" colourWheel").ids]


def test_punctuation_is_split_only_at_tokenizer_boundaries():
    def pre_tokenize(**overrides) -> list[str]:
        vocabulary = TokenizerFile(
            json.dumps(definition | overrides).encode(), is_json=True
        ).load()
        return vocabulary.pre_tokens(pa.array(["One, two.., 3."])).distinct.to_pylist()

    definition = json.loads(
        Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).read_text()
    )
    token_with_period = {
        **definition["added_tokens"][0],
        "id": 49_408,
        "content": "two.",
    }
    assert pre_tokenize() == ["One", ",", " two", "..,", " 3."]
    assert pre_tokenize(added_tokens=[token_with_period]) == [
        "One",
        ",",
        " two..,",
        " 3.",
    ]
    assert pre_tokenize(pre_tokenizer={"type": "WhitespaceSplit"}) == [
        "One,",
        " two..,",
        " 3.",
    ]


def test_full_cache_does_not_evict_hot_keys():
    computed_keys = []
    cache = Cache(
        lambda keys: [computed_keys.append(key) or len(key) for key in keys],
        pa.int32(),
        capacity=16,
    )
    for batch in range(50):
        keys = ["often", *(f"{batch}{'x' * length}" for length in range(5))]
        assert cache(pa.array(keys)).to_pylist() == list(map(len, keys))
    assert computed_keys.count("often") == 1


def test_cache_hits_regardless_of_key_length_or_batch_position():
    computed_keys = []
    cache = Cache(
        lambda keys: [computed_keys.append(key) or len(key) for key in keys], pa.int32()
    )
    keys = [
        "",
        *(
            f"{'x' * prefix_len}é{'x' * suffix_len}"
            for prefix_len in range(20)
            for suffix_len in range(20)
        ),
    ]
    for batch in (keys, keys[::-1], keys[::7]):
        assert cache(pa.array(batch)).to_pylist() == list(map(len, batch))
    assert computed_keys == keys


def test_token_counts_job_avoids_shuffle_and_flags_long_texts(spark):
    counts_df = jobs.token_counts(spark, get_data_dir("sf0.001"))
    encode = load_reference_encoder(jobs.PIECE_TOKENIZER)
    assert "Exchange" not in get_physical_plan(counts_df)
    rows = collect_by_key(counts_df, "doc_id")
    for doc in read_input(get_data_dir("sf0.001"), "documents").to_pylist():
        n_tokens = len(encode(doc["text"]))
        assert (rows[doc["doc_id"]]["n_tokens"], rows[doc["doc_id"]]["over_limit"]) == (
            n_tokens,
            n_tokens > 4_096,
        )


def test_priority_queue_merges_match_naive_bpe():
    rng, merges = random.Random(2), {}
    while len(merges) < 30:
        pair = (
            rng.randrange(2 + len(merges) // 3),
            rng.randrange(2 + len(merges) // 3),
        )
        merges.setdefault(pair, (len(merges), 2 + len(merges)))
    for _ in range(500):
        word = rng.choices([0, 1], k=rng.randrange(25))
        expected = list(word)
        while candidates := [
            (merges[pair], index)
            for index, pair in enumerate(pairwise(expected))
            if pair in merges
        ]:
            (_, symbol), index = min(candidates)
            expected[index : index + 2] = [symbol]
        assert bpe.apply_merges(word, merges) == expected


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = resolve_tokenizer_path(name)
    encode = load_reference_encoder(name)
    decode = Tokenizer.from_file(path).decode
    rows = collect_records(
        bpe.decode(bpe.encode(create_documents_df(spark, texts()), path), path),
        "doc_id",
    )
    for row, text in zip(rows, texts(), strict=True):
        assert row["ids"] == packed(encode(text or ""))
        assert row["text"] == decode(encode(text or ""), skip_special_tokens=False)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(table):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    partial_char_id = load_reference_encoder(BYTE_TOKENIZER)("🙂")[0]
    encoded_df = table(
        "doc_id long, ids binary",
        [(0, packed([64, 4_000_000_000, partial_char_id])), (1, None)],
    )
    assert [
        row["text"] for row in collect_records(bpe.decode(encoded_df, path), "doc_id")
    ] == ["a�", ""]


def test_bpe_round_trip_job_reports_digests(spark):
    rows = collect_by_key(jobs.bpe_round_trip(spark, get_data_dir("sf0.001")), "doc_id")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    for doc in read_input(get_data_dir("sf0.001"), "documents").to_pylist():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        row = rows[doc["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        )


@pytest.mark.parametrize("operator", [count_tokens, bpe.encode])
def test_operators_preserve_row_count(spark, operator):
    path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    assert (
        operator(
            create_documents_df(spark, ["a", "a", None], [1, 1, None]), path
        ).count()
        == 3
    )
    assert operator(create_documents_df(spark, []), path).isEmpty()


def test_rejects_tokenizer_with_multi_word_tokens(tmp_path):
    definition = json.loads(
        Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).read_text()
    )
    definition["added_tokens"].append(
        {**definition["added_tokens"][0], "id": 49_408, "content": "two words"}
    )
    (tmp_path / "phrases.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="neighbouring words"):
        TokenizerFile.read(str(tmp_path / "phrases.json"))
