"""Encoding whole texts with a byte-level BPE tokenizer file, a batch at a time.

Such a tokenizer first splits a text into pieces (a word with the space before it, a number, a run
of punctuation or white space) and then encodes each piece by itself. Words repeat, so the pieces'
ids are remembered, and a batch only looks up its distinct words. The ids equal those that
``Tokenizer.encode(text, add_special_tokens=False)`` returns.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

#: How byte-level BPE tokenizers split a text before merging.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes of memory for the words that each Python worker remembers. Others are encoded each time.
REMEMBERED_BYTES = 40 << 20
#: Longer pieces aren't remembered, and what an entry takes beside its characters and ids.
LONGEST_REMEMBERED = 64
_ENTRY_BYTES = 180
#: Bytes of text encoded at once, longer single texts apart. Encoding takes many times as much memory.
SLICE_BYTES = 2 << 20


class Encoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        self.by_piece = (
            (pre.get("type"), pre.get("use_regex"), pre.get("add_prefix_space")) == ("ByteLevel", True, False)
            and spec["normalizer"] is None
            and spec["post_processor"] is None
        )
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED_BYTES
        if self.by_piece:
            self.symbols = self._symbols()
            # A byte that UTF-8 never uses parts the pieces when many are encoded at once.
            self.mark = min(set(pre_tokenizers.ByteLevel.alphabet()) - set(self.symbols.values()))
            self.pieces = Tokenizer.from_file(path)
            self.pieces.pre_tokenizer = pre_tokenizers.Split(self.mark, "isolated")

    def _symbols(self) -> dict[int, str]:
        """The character that stands for each byte, asked of the tokenizer with characters that
        together hold every byte of UTF-8."""
        points = [*range(0x800), *range(0x800, 0x10000, 0x800), *range(0x10000, 0x110000, 0x40000), 0x100000]
        symbols = {}
        for c in (chr(p) for p in points if not 0xD800 <= p < 0xE000):
            shown = "".join(s for s, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c))
            symbols.update(zip(c.encode(), shown, strict=True))
        return symbols

    def _merge(self, pieces: list[str]) -> list[bytes]:
        shown = self.mark.join(p.encode().decode("latin-1").translate(self.symbols) for p in pieces)
        ids = np.array(self.pieces.encode_batch_fast([shown], add_special_tokens=False)[0].ids, "<u4")
        marks = np.flatnonzero(ids == self.pieces.token_to_id(self.mark)).tolist()
        data = ids.tobytes()
        return [data[4 * a : 4 * b] for a, b in zip([0, *(m + 1 for m in marks)], [*marks, len(ids)], strict=True)]

    def _texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text, or word with its space, as little-endian 32-bit integers."""
        ids = list(map(self.known.get, texts))
        new = [i for i, known in enumerate(ids) if known is None]
        cuts = [self._cut(texts[i]) for i in new]
        pieces = list(set(chain.from_iterable(cuts)) - self.known.keys())
        found = dict(zip(pieces, self._merge(pieces))) if pieces else {}
        for i, cut in zip(new, cuts):
            ids[i] = b"".join([self.known.get(p) or found[p] for p in cut]) if len(cut) > 1 else found[cut[0]] if cut else b""
        self._remember(found.items())
        self._remember((texts[i], ids[i]) for i in new)
        return ids

    def _remember(self, coded: Iterable[tuple[str, bytes]]) -> None:
        for text, ids in coded:
            if self.room <= 0:
                return
            if len(text) <= LONGEST_REMEMBERED and text not in self.known:
                self.known[text] = ids
                self.room -= _ENTRY_BYTES + len(text) + len(ids)

    def _cut(self, text: str) -> tuple[str, ...]:
        if text[:1] == " ":  # most words are letters, perhaps with a mark behind them
            if text[1:].isalpha():
                return (text,)
            if text[1:-1].isalpha() and text[-1] in ",.;:!?":
                return text[:-1], text[-1]
        return tuple(PIECE.findall(text))

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def batch(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (NULL: empty), each text followed by ``end_id``, and where each text ends."""
        texts = texts.fill_null("")
        # A space after something else than a space starts a piece, so texts without double spaces
        # split into words there. Other texts go to the tokenizer whole, as do those that name an
        # added token.
        whole = pc.match_substring(texts, "  ") if self.by_piece else pa.array(np.ones(len(texts), bool))
        for a in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, a))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts, words = words.offsets.to_numpy()[:-1], words.flatten()
        coded = words.dictionary_encode()
        distinct = pc.binary_join_element_wise("", coded.dictionary, " ").to_numpy(zero_copy_only=False).tolist()
        first = self._texts(words.take(starts).to_pylist()) if self.by_piece else [b""] * len(texts)
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            first[i] = self._whole(texts[i].as_py())
        entries = [*(self._texts(distinct) if self.by_piece else [b""] * len(distinct)), *first]
        codes = coded.indices.to_numpy().copy()
        codes[starts] = len(distinct) + np.arange(len(texts))  # no space before a text's first word
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        size, at = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        filled = np.cumsum(size)
        ends = filled[np.append(starts[1:], len(codes)) - 1]
        ids = np.frombuffer(b"".join(entries), "<u4")[np.repeat(at - filled + size, size) + np.arange(filled[-1])]
        return np.insert(ids, ends, end_id).astype("<u4", copy=False), ends + np.arange(1, len(texts) + 1)


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which keeps what it has learned from task to task."""
    return Encoder(path)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose texts hold some SLICE_BYTES together. At the end, memory that Arrow keeps
    for more batches is given back, as Spark's Python workers live on between tasks."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
