"""Test that word-by-word encoding produces the same token ids as full-text encoding."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from spotgauge.llm import tokenizing
from spotgauge.llm.queries import PACKING_TOKENIZER, STORE_TOKENIZER
from spotgauge.llm.tokenizing import CachedEncoder, load_encoder, tokenizer_path
from tests.llm.corpus import odd_rows, reference_token_ids

TEXT_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85  　.,'!aZs9éàΣİ́漢😀\0",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["sliced off", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=400)
@given(texts=st.lists(TEXTS, max_size=6))
def test_token_ids_match_reference_for_arbitrary_text(name, texts):
    assert encode_texts(load_encoder(tokenizer_path(name), 2), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_token_ids_match_reference_for_low_code_points_in_every_word_position(name):
    encoder = load_encoder(tokenizer_path(name), 2)
    texts = [
        f"{char} a{char}b {char}{char}\n{char}x e{char}, x{char}\nA"
        for char in map(chr, range(0x900))
    ]
    assert encoder._cuts_words and encode_texts(encoder, texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_full_cache_stays_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_FRAGMENTS", 800)
    encoder = CachedEncoder(tokenizer_path(STORE_TOKENIZER), 2)
    for _, text, *_ in odd_rows()[:30]:
        assert encode_texts(encoder, [text]) == [
            reference_token_ids(STORE_TOKENIZER, text)
        ]
        assert len(encoder._known) <= 800


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(STORE_TOKENIZER))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    expected = tokenizer.encode(" one two, three ", add_special_tokens=False).ids
    assert encode_texts(
        CachedEncoder(str(tmp_path / "stripping.json"), 70_000), [" one two, three "]
    ) == [[*expected, 70_000]]
