"""Check that the encoder returns the tokenizer's exact ids regardless of text splitting and caching."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from hirelens.llm.corpus import PACKING_TOKENIZER, STORE_TOKENIZER
from hirelens.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpora import plain_ids

WHITESPACE = (
    " \n\t\r\xa0\x85\x1c\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
)
TEXT_FRAGMENTS = [
    *"aZéΣ1.,:?'s日न🙂\N{COMBINING ACUTE ACCENT}",
    *WHITESPACE,
    " ",
    "word",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


def encode_to_lists(
    encoder: Encoder, texts: pa.Array, end_id: int | None = None
) -> list[list[int]]:
    ids, offsets = encoder.encode(texts, end_id)
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_encoder_matches_whole_text_tokenization(name):
    small_cache_encoder = Encoder(
        Path(tokenizer_file(name)).read_text(), memory_bytes=2000
    )

    @settings(max_examples=600, deadline=None)
    @given(TEXTS_STRATEGY)
    def assert_ids_match(texts):
        sliced = pa.array(["before", *texts, "after"])[1:-1]
        assert encode_to_lists(small_cache_encoder, sliced, 7) == [
            [*plain_ids(name, text), 7] for text in texts
        ]

    assert_ids_match()


def test_encodes_whole_text_when_tokenizer_does_not_split_on_spaces():
    tokenizer = Tokenizer.from_file(tokenizer_file(STORE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    text = "first line,\nsecond line."
    assert encode_to_lists(Encoder(tokenizer.to_str()), pa.array([text])) == [
        tokenizer.encode(text).ids
    ]
