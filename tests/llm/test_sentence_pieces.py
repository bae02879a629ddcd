"""Sentence-piece encoding against the library itself, also with another character map."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from wattgrid.llm import sentence_pieces

PARTS = [" ", "  ", "\n", "\t ", " ", "  ", "\x1c", "​", "a", "It's", "42", "--", "é", " é", "😀", "é", "<s>", "the", " mill",
         " river", "x" * 80, "\r\n", "中文", "\x00", "▁", " ▁a", "ﬁ", "Å", "㍿", "ｆｕｌｌ", "½"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)


def proto(path, rules=None):
    """The model, or a copy with the built-in character map ``rules``."""
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if rules:
        normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rules)
        own = sentencepiece_model_pb2.ModelProto.FromString(normaliser.serialized_model_proto()).normalizer_spec
        model.normalizer_spec.precompiled_charsmap = own.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


def texts(count, seed):
    random = np.random.default_rng(seed)
    return ["", " ", "▁", *("".join(random.choice(PARTS, random.integers(0, 14))) for _ in range(count))]


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_tokens_and_places_equal_the_library(path, rules):
    model = sentence_pieces.SentencePieces(proto(path, rules))
    assert model.by_piece == (rules is None)
    rows = texts(2000, 5)
    ids, ends, begins = model.encode(pa.array(rows, pa.string()))
    for text, lo, hi in zip(rows, begins, begins[1:]):
        want = model.processor.encode(text, return_type="proto").pieces
        places = [p.end for p in want]
        assert ids[lo:hi].tolist() == [p.id for p in want], repr(text)
        got = ends[lo:hi].tolist()
        # within a character of several byte tokens the library gives no places
        whole = [k for k, p in enumerate(want) if not model.processor.is_byte(p.id)]
        assert [got[k] for k in whole] == [places[k] for k in whole], repr(text)


def test_documents_round_trip(spark, path):
    rows = [(k, t, "clash") for k, t in enumerate(texts(300, 6))] + [(None, None, "clash"), (3, "the mill " * 30000, "clash")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    found = sentence_pieces.decode(sentence_pieces.encode(table, path), path).collect()
    got = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found)
    want = [own.encode(t or "", add_bos=True, add_eos=True) for _, t, _ in rows]
    assert got == sorted((k or -1, ids, own.decode(ids)) for (k, _, _), ids in zip(rows, want))
    assert sorted(map(str, found)) == sorted(map(str, sentence_pieces.round_trip(table, path).collect()))
    for r in found:
        assert len(r.starts) == len(r.ends) == len(r.ids) // 4 and r.starts[1:] == r.ends[:-1]
    assert sentence_pieces.encode(table.limit(0), path).count() == 0
