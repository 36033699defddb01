from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemart.llm.packing import PackingPlan, cutting_patterns, pack_documents, padded


def test_patterns_cover_every_length():
    counts = {600: 10, 424: 9, 300: 7, 100: 40, 1: 3}
    covered = defaultdict(float)
    for pattern, amount in cutting_patterns(counts, 1024):
        assert sum(k * n for k, n in pattern.items()) <= 1024
        for k, n in pattern.items():
            covered[k] += n * amount
    assert all(abs(covered[k] - n) < 1e-6 for k, n in counts.items())


def test_plan_fills_sequences_without_gaps():
    draw = random.Random(1)
    for trial in range(5):
        counts = {draw.randrange(1, 64): draw.randrange(1, 200) for _ in range(30 if trial else 0)}
        plan, used = PackingPlan.of(counts, 64), defaultdict(list)
        for length, n in counts.items():
            for rank in range(n):
                pieces = plan.pieces(length, rank)
                assert sum(p[0] for p in pieces) == length
                for size, sequence, offset in pieces:
                    used[sequence].append((offset, size))
        for places in used.values():
            ends = [0, *np.cumsum([s for _, s in sorted(places)]).tolist()]
            assert [o for o, _ in sorted(places)] == ends[:-1]
            assert padded(ends[-1], 64) == ends[-1]
        assert not used or max(used) < plan.sequences


def test_pieces_rebuild_every_document(spark, odd_docs, tokenizer_path):
    rows = pack_documents(odd_docs, tokenizer_path, capacity=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for r in odd_docs.where("doc_id != 10 or doc_id is null").collect():
        ids = np.frombuffer(b"".join(i for _, i in sorted(found[r.doc_id])), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    assert len(found[10]) >= 2
    for places in sequences.values():
        ends = [0, *np.cumsum([s for _, s in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1]
        assert ends[-1] <= 64 and padded(ends[-1], 64) == ends[-1]
    assert pack_documents(odd_docs.limit(0), tokenizer_path).count() == 0
