"""SentencePiece ids and texts against the library itself."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from punchflow.llm.piece_merges import Merges, decode_ids, encode_texts


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def test_ids_equal_the_librarys(model):
    library = SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        merges = Merges(file.read())
    pick = random.Random(3)
    texts = ["", " ", "▁a", "<s> <0x0A>", "\x00", "a\xa0b", "x" * 5000, "no space " * 3, "\n\t a"]
    texts += [" " * size + after for size in range(80) for after in ("", "a", ".\n ")]
    texts += ["".join(pick.choice(letters) for _ in range(pick.randint(1, 60))) for _ in range(300)
              for letters in ("ab ", "theinrsao ", "日本語 中文", "  \n\t1", "👍🏽é́ß𐍈 x", "=-_ #")]
    assert [ids_of(ids) for ids in merges.encode(texts)] == library.encode(texts, add_bos=True, add_eos=True)


def test_every_piece_is_its_own_encoding(model):
    library = SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        merges = Merges(file.read())
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(3, len(library))]
    assert [ids_of(ids) for ids in merges.encode(pieces)] == library.encode(pieces, add_bos=True, add_eos=True)


def test_documents_come_back_whole(spark, model):
    long = "many words and a very longwordwithoutanyspace " * 40_000
    rows = [(1, "Some text."), (1, "Some text."), (2, None), (3, ""), (None, "  no id "), (5, long)]
    documents = spark.createDataFrame([(*row, b"x") for row in rows], "doc_id long, text string, ids binary")
    found = decode_ids(encode_texts(documents, model), model).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == sorted((i or 0, text or "") for i, text in rows)
    assert [ids_of(r.ids) for r in found if r.doc_id == 2] == [[1, 2]]
    assert encode_texts(documents.limit(0), model).count() == 0
