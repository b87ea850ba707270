import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from carepulse.llm.pieces import DEFAULT_MODEL, decode_pieces, encode_pieces, piece_model, piece_tokens, stretches


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))


def assert_same(library, texts):
    ids = piece_model().encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts, add_bos=True, add_eos=True, num_threads=1)
    assert [piece_model().decode(i) for i in ids] == [library.decode(i.tolist()) for i in ids]


def test_made_up_texts_get_the_ids_of_the_library(library):
    rng = random.Random(1)
    kinds = ["ab the ", "▁ ", "hat-=_*/\\.", "éüß漢字🙂\n\t\x00 ", "0123456789abcdef", "thaterins", "ABCabc{}()", "<s></s> <0x0A>"]
    assert_same(library, ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randint(0, 60))) for _ in range(5_000)])
    assert_same(library, ["".join(rng.choice("thaeisno ") for _ in range(rng.randint(0, 400))) for _ in range(500)])
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    assert_same(library, ["".join(rng.choices(names, k=rng.randint(0, 30))) for _ in range(3_000)])


def test_runs_of_spaces_and_very_long_words(library):
    assert_same(library, [" " * n + end for n in range(70) for end in ("", "the", "\n漢")])
    assert_same(library, ["x" * 200_000, " " * 200_000, "hat" * 50_000, "=-" * 40_000, "漢字" * 30_000])


def test_any_ids_decode_as_in_the_library(library):
    rng = random.Random(2)
    for _ in range(2_000):
        ids = [rng.choice((rng.randrange(32_000), rng.randrange(3, 259), rng.randrange(3), 28705)) for _ in range(rng.randint(0, 9))]
        assert piece_model().decode(np.array(ids, "<u4")) == library.decode(ids)


def test_stretches_cover_every_text_once():
    for lengths in ([], [0, 0], [5, 50, 5, 5, 5], [9] * 7):
        covered = [i for part in stretches(lengths, 10) for i in range(len(lengths))[part]]
        assert covered == list(range(len(lengths)))


def test_odd_rows(spark, library, odd_docs, no_docs):
    rows = encode_pieces(odd_docs).withColumn("text", decode_pieces("ids")).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert encode_pieces(no_docs).count() == 0


def test_digests_of_a_folder(spark, library, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in piece_tokens(spark, str(tmp_path)).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    wanted = set()
    for doc in odd_docs.collect():
        ids = library.encode(doc.text or "", add_bos=True, add_eos=True)
        wanted.add((doc.doc_id, len(ids), digest(np.array(ids, "<u4").tobytes()), digest(library.decode(ids).encode())))
    assert found == wanted
