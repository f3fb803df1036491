"""Token ids, token files and packing: exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from storepulse.llm import jobs, packing, token_store
from storepulse.llm.shared import new_folder
from storepulse.llm.tokens import TextEncoder
from tests.llm.rows import ODD, docs_of

END = 2


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_ids_of_the_whole_text(path):
    encoder, rng = TextEncoder(path, max_kept=50), random.Random(1)
    signs = list(" \n\t ab'sé1²!\r\x1c​　-") + ["'ll", "the", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 14)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, path):
    rows = [r for r in ODD if r[0] is not None]
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(docs_of(spark, rows), folder, path, END)
    back = token_store.read_tokens(spark, folder).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in back]
    assert [r.doc_id for r in back] == sorted(i for i, _ in rows)
    assert ids == [plain_ids(path, t) + [END] for _, t in sorted(rows, key=lambda r: r[0])]
    assert [r.start for r in back] == np.cumsum([0] + [len(i) for i in ids])[:-1].tolist()
    files = [r.file for r in token_store.read_manifest(spark, folder).collect()]
    single = [s for s in (token_store.Shard(folder, f).find(6) for f in files) if s is not None]
    assert len(single) == 1 and single[0].tolist() == ids[-1]


def test_token_files_of_no_rows_and_of_rows_without_id(spark, path):
    folder = new_folder(spark, "tokens")
    token_store.write_tokens(docs_of(spark, ODD).limit(0), folder, path, END)
    assert token_store.read_tokens(spark, folder).count() == 0
    with pytest.raises(Exception, match="without doc_id"):
        token_store.write_tokens(docs_of(spark, ODD), new_folder(spark, "tokens"), path, END)


def test_packing_keeps_every_token_once(spark, path):
    rows = packing.pack_documents(docs_of(spark, ODD), path, END, max_tokens=64, block_bytes=40_000).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, text in [r for r in ODD if r[0] != 4]:
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert all(r.length == 64 for r in pieces[1:])
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == plain_ids(path, text) + [END]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    bins, _ = packing.best_fit(lengths, np.array([100.0, 4.0, 6000.0 + 4000]), np.array([1.0, 0.5, 0.5]), rule)
    assert np.bincount(bins, lengths).max() <= 100 and np.bincount(bins).max() <= 4
    tokens_only, _ = packing.best_fit(lengths, np.array([100.0, 100.0, 10_000.0]), np.array([1.0, 0, 0]))
    assert tokens_only.max() + 1 <= 1.03 * lengths.sum() / 100 + 1


def test_packed_documents_fill_their_sequences(spark, data_root):
    packed = jobs.packed_sequences(spark, f"{data_root}/sf0.01").toPandas()
    assert packed.sequence_id.nunique() <= 1.01 * packed.length.sum() / 1024 + 1


def test_ids_that_do_not_fit_are_an_error(spark, path):
    for end_id, id_bytes in ((END, 1), (1 << 16, 2)):
        with pytest.raises(ValueError):
            token_store.write_tokens(docs_of(spark, ODD), new_folder(spark, "tokens"), path, end_id, id_bytes=id_bytes)
