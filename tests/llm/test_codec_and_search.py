"""The SentencePiece codec against the library, and vector search against brute force."""

import os
import random

import numpy as np
import pytest

from scorekeep.llm import nearest, piece_codec


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_codec_equals_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    library, pick = SentencePieceProcessor(model_file=model_file), random.Random(2)
    letters = "abcdeinrst  ▁\n.,-=_013éßñ中​𝕏\t'\\/()"
    texts = ["", " ", "  a  b ", "\x00", "<s> </s>", "a" * 3000, " " * 300, "==" * 90]
    texts += ["".join(pick.choices(letters, k=pick.randint(0, 200))) for _ in range(800)]
    rows = piece_codec.encode_documents(spark.createDataFrame([(t,) for t in [None, *texts]], "text string"), model_file).collect()
    for r in rows:
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids) and r["decoded"] == library.decode(ids)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).round(3)
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1010, [0.0] * 16), (1020, [float("nan")] * 16), (1030, [float("inf")] * 16), (1040, [None] * 16)]
    found = nearest.find_nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda i: i % 10 == 0,
                                 query_block=7, row_block=40).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = set()
    for q in range(0, 300, 10):
        score = np.round(unit @ unit[q], 9)
        best = [i for i in np.lexsort((np.arange(300), -score)).tolist() if i != q][:5]
        expected |= {(q, rank, i) for rank, i in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == expected
