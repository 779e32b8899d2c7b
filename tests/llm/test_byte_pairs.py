"""Cut and joined encodings against the tokenizers library encoding each text at once."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.conftest import data_dir
from tidemark.llm import byte_pairs
from tidemark.sources.inputs import read_input

FILE = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as file:
    PAIRS = byte_pairs.BytePairs(file.read())


def at_once(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(st.one_of(
    st.text(alphabet="abehinorst", max_size=150),
    st.text(alphabet=" 'stredvml\n1.,é<|", max_size=120),
    st.text(alphabet=st.characters(codec="utf-8"), max_size=60),
    st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", "'re", "''s", "  ", "\n\n\n", "中文", "aaaa",
                              "\U0001f600", "1234", "....", " the", "ational"]), max_size=25).map("".join)),
    st.integers(1, 40))
def test_joined_pieces_equal_the_whole_text(text, longest):
    ids = PAIRS.join_all([PAIRS.encode(piece) for piece in byte_pairs.pieces(text, longest)])
    assert ids.tolist() == at_once(text)
    assert PAIRS.decode(ids.tolist()) == text


@pytest.mark.parametrize("text", [" " * 30000, "\n" * 20001 + "a", "a" * 40000, "ab<|endoftext|>" * 3000, "é1" * 9000])
def test_long_runs(text):
    ids = PAIRS.join_all([PAIRS.encode(piece) for piece in byte_pairs.pieces(text, byte_pairs.PIECE_CHARS)])
    assert ids.tolist() == at_once(text)


def test_pieces_are_short_and_whole():
    for n in (0, 1, 7, 8, 9, 1000):
        cut = byte_pairs.pieces("x" * n, 8)
        assert "".join(cut) == "x" * n and max(map(len, cut)) <= 8


def test_a_cut_character_shows_as_the_library_shows_it():
    ids = at_once("\U0001f600中")
    for end in range(len(ids) + 1):
        assert PAIRS.decode(ids[:end]) == LIBRARY.decode(ids[:end], skip_special_tokens=False)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document(spark, scale):
    want = sorted((r.doc_id, len(at_once(r.text)),
                   hashlib.sha256(",".join(map(str, at_once(r.text))).encode()).hexdigest(),
                   hashlib.sha256((r.text or "").encode()).hexdigest())
                  for r in read_input(spark, data_dir(scale), "documents").collect())
    assert sorted(map(tuple, byte_pairs.document_byte_pairs(spark, data_dir(scale)).collect())) == want


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "la " * 2000, 0), (3, "la " * 2000, 1), (3, "b" * 5000, 0),
            (None, "x" * 3000, 0), (None, "la " * 2000, 0), (2**62 + 1, "é " * 900, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = byte_pairs.encode_documents(docs, FILE, longest=100).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted([(i, at_once(t)) for i, t, _ in rows], key=key)
    assert byte_pairs.decode_documents(byte_pairs.encode_documents(docs.limit(0), FILE), FILE).count() == 0
