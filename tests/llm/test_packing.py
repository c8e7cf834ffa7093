import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratefold.llm import tokens
from ratefold.llm.packing import pack_documents, unpack_pieces
from ratefold.llm.tokens import Encoder, read_tokenizer
from tests.llm import made_up

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!?'aZ9é語\xa0\x85\x1c ",
    "'s",
    "'ll",
    "  ",
    "\n\n",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    definition = read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    reference = Tokenizer.from_str(definition)
    encoder = Encoder(definition)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    @example(
        [
            f"a{chr(codepoint)}'s 1{chr(codepoint)}  {chr(codepoint)}"
            for codepoint in range(0x3100)
        ]
    )
    @example([" " * 40_000 + "x", "ab" * 20_000, "-" * 5_000])
    def assert_ids_match(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_ids_match()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_slicing_at_every_boundary_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 1)
    definition = read_tokenizer(str(Path(os.environ["TOKENIZER_DIR"], name)))
    reference = Tokenizer.from_str(definition)
    encoder = Encoder(definition)

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, *"/_、。，の"])
            | st.characters(codec="utf-8")
        )
    )
    @example(
        [
            f"{chr(codepoint)}  {chr(codepoint)}\n\n{chr(codepoint)},。"
            for codepoint in range(0x3100)
        ]
    )
    def assert_ids_match(parts):
        (ids,) = encoder.encode(pa.array(["".join(parts)]))
        assert (
            ids.tolist()
            == reference.encode("".join(parts), add_special_tokens=False).ids
        )

    assert_ids_match()


def test_special_token_is_not_split(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 1)
    definition = read_tokenizer().replace("<|endoftext|>", "<|end of text|>")
    (special_token,) = json.loads(definition)["added_tokens"]
    (ids,) = Encoder(definition).encode(pa.array([special_token["content"]]))
    assert ids.tolist() == [special_token["id"]]


@pytest.mark.parametrize("unit", ["some words ", "日本語の文。", "1,2,", "line\n"])
def test_long_text_is_encoded_in_bounded_slices(monkeypatch, tokenizer, unit):
    monkeypatch.setattr(tokens, "SLICE_CHARS", 1000)
    encoder = Encoder(read_tokenizer())
    text = unit * 5000
    assert max(map(len, encoder._slices(text))) <= 1000 + len(unit)
    (ids,) = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_size_class_k_packs_k_pieces_per_sequence(spark):
    docs_df = made_up.make_documents_df(
        spark, [made_up.prose(n, n % 450) for n in range(1500)]
    ).coalesce(1)
    sequences = pack_documents(docs_df).collect()
    underfilled = [
        row.size_class for row in sequences if len(row.pieces) < row.size_class
    ]
    assert len(underfilled) == len(set(underfilled))
    for row in sequences:
        assert {min(1024 // piece.length, 16) for piece in row.pieces} == {
            row.size_class
        }
        assert len(row.pieces) <= row.size_class or row.size_class == 16
    assert sum(row.n_tokens for row in sequences) > 0.98 * 1024 * len(sequences)
    assert sequences == pack_documents(docs_df.sortWithinPartitions("text")).collect()


def test_short_documents_are_not_split_when_max_waste_is_one(spark):
    docs_df = made_up.make_documents_df(
        spark, [made_up.prose(n, n) for n in range(150)]
    )
    pieces = unpack_pieces(pack_documents(docs_df, max_waste=1)).collect()
    assert len(pieces) == 150


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = made_up.documents(spark, [(None, "a"), (1, "a"), (1, "a")])
    pieces = unpack_pieces(pack_documents(docs_df)).collect()
    assert sorted((str(p.doc_id), p.length) for p in pieces) == [
        ("1", 2),
        ("1", 2),
        ("None", 2),
    ]
    assert pack_documents(docs_df.limit(0)).collect() == []


def test_packing_does_not_shuffle(spark):
    plan = (
        pack_documents(made_up.make_documents_df(spark, ["a"]))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "Exchange" not in plan.toString()
