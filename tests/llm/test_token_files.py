from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemart.llm.encoding import LONGEST_REMEMBERED, Encoder, slices
from tidemart.llm.token_files import read_token_files, write_token_files


def test_files_hold_every_document_in_order(spark, odd_docs, tokenizer_path, scratch):
    write_token_files(odd_docs, f"{scratch}/corpus", tokenizer_path)
    read = read_token_files(spark, f"{scratch}/corpus").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in odd_docs.collect()))
    assert [r.doc_id for r in read] == [k if known else None for known, k, _ in rows]
    at = 0
    for (_, _, text), r in zip(rows, read, strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert r.start == at
        at += len(ids)


def test_no_documents(spark, odd_docs, tokenizer_path, scratch):
    write_token_files(odd_docs.limit(0), f"{scratch}/corpus", tokenizer_path)
    assert read_token_files(spark, f"{scratch}/corpus").count() == 0


def test_remembered_words_are_bounded(tokenizer_path):
    encoder = Encoder(tokenizer_path)
    encoder.room = 50_000
    texts = ["long" * 500_000, " ".join(f"w{k}x" for k in range(3000)), "a b c"]
    for _ in range(2):
        ids, ends = encoder.batch(pa.array(texts), 0)
        assert [p[:-1].tolist() for p in np.split(ids, ends)[:-1]] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sum(len(k) + len(v) for k, v in encoder.known.items()) < 50_000 and max(map(len, encoder.known)) <= LONGEST_REMEMBERED


def test_memory_does_not_grow_with_a_batch(tokenizer_path):
    encoder = Encoder(tokenizer_path)
    encoder.room = 0
    texts = [" ".join(f"w{k}" for k in range(3000)) for _ in range(600)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    assert batch.nbytes > 8 << 20
    tracemalloc.start()
    try:
        documents = sum(len(encoder.batch(part["text"], 0)[1]) for part in slices(iter([batch]), "text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert documents == len(texts)
    assert peak < 50 << 20
