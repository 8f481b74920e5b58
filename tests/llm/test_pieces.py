import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from variantgraph.llm import pieces

# Made up for the test: white space of every kind, characters outside the vocabulary, ids written out as text.
ODD = ["", " ", "  a  b ", "\n\n\tx\r\n", "▁a ▁", "<s></s><0x0A><unk>", "a\0b", "𒀀𒀀 🜚é́", "ntnt" * 5000, " " * 3001, "�", "ﬁ½Å"]


@pytest.fixture(scope="module")
def encoder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(pieces.model_path(), "rb") as file:
        return pieces.Encoder(file.read())


@pytest.mark.parametrize("text", ODD)
def test_odd_texts_encode_as_the_library_does(encoder, text):
    ids = encoder.encode(text)
    assert ids == encoder.model.encode(text)
    assert encoder.decode(ids) == encoder.model.decode(ids)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text(alphabet="aeinrst  \n▁é世", max_size=60)))
def test_any_text_encodes_as_the_library_does(encoder, text):
    assert encoder.encode(text) == encoder.model.encode(text)


def test_border_check_equals_merging_both_pieces(encoder):
    names = sorted(encoder.ids, key=encoder.ids.get)[::400]
    by_id = {i: piece for piece, i in encoder.ids.items()}
    for first in names:
        for second in names:
            # The first character keeps the library's leading space apart from the pair.
            whole = encoder.model.encode("\n" + (first + second).replace("▁", " "))
            cut = [by_id.get(i) for i in whole][-2:] == [first, second]
            assert encoder.fits(first, second) == cut, (first, second)


def test_documents_keep_their_rows(spark, encoder):
    texts = [(1, "one two"), (2, None), (3, ""), (3, "one two"), (None, "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'a' as ids", "1 as n_tokens")
    full = sorted(map(tuple, pieces.encode_documents(docs, pieces.model_path()).collect()), key=str)
    assert full == sorted([(k, encoder.model.encode(t or ""), t or "") for k, t in texts], key=str)
    for row, (_, ids, text) in zip(
        sorted(map(tuple, pieces.encoding_digests(docs, pieces.model_path()).collect()), key=lambda r: (str(r[0]), r[1])),
        sorted(full, key=lambda r: (str(r[0]), len(r[1]))),
    ):
        assert row[1:] == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()
        )
    assert pieces.encoding_digests(docs.where("false"), pieces.model_path()).count() == 0
