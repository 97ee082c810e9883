"""Byte-level BPE as a streaming transducer with bounded look-ahead, and its decoder.

Merging the bytes of a long run can depend on bytes further right, but only up
to a distance that follows from the merge list. ``sufficient_lookahead``
computes it: two continuations of the same bytes can differ in their tokens at
most that far to the left of where they part. So a token is final once that many
bytes follow it, or once its piece of text ends, since merges never cross pieces.
All text takes this way, from windows of constant size, and ids leave in parts as
soon as they are final. A bounded memory of pieces spares merging frequent ones again.

The decoder feeds the bytes of a few thousand tokens at a time to an incremental
UTF-8 state machine. It emits a character when its last byte arrives, also across
the parts, and a replacement character for bytes that can't be text.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tokenizing import byte_letters

#: How byte-level vocabularies cut text before merging: contractions, then runs of letters,
#: digits or marks, each with the space before it, then white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters of pieces a worker remembers, about 150 MB with their ids.
REMEMBERED_CHARACTERS = 6_000_000
#: Characters of a text that are cut into pieces at a time.
WINDOW = 1 << 16
#: Ids from which pairs wait in a heap; below, looking at all of them again is faster.
_LONG = 128
_DIGEST = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes must follow a token before no continuation can change it.

    Let two texts part at some byte. Applying the merges in order, the leftmost
    difference moves left only when a merge joins the token before it, ``left``,
    with a ``right`` that one of the texts has there. That ``right`` begins with
    the ``left`` of the previous such move. The furthest a chain of moves gets
    is the sum of its left parts, maximised here over all chains in merge order.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class StreamingBPE:
    """Encoder and decoder for the byte-level tokenizer file at ``path``."""

    def __init__(self, path: str, remembered: int = REMEMBERED_CHARACTERS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        spelled = {token: bytes(map(byte_of.__getitem__, token)) for token in spec["model"]["vocab"]
                   if all(c in byte_of for c in token)}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = [(spelled[a], spelled[b]) for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.id_of = {spelled[token]: i for token, i in spec["model"]["vocab"].items() if token in spelled}
        self.bytes_of = {i: b for b, i in self.id_of.items()} | {i: t.encode() for t, i in self.special.items()}
        self.lookahead = sufficient_lookahead(pairs)
        self.longest = max(map(len, self.id_of))
        self._rank = {(self.id_of[a], self.id_of[b]): (k, self.id_of[a + b]) for k, (a, b) in enumerate(pairs)}
        self._byte_ids = [self.id_of[bytes([b])] for b in range(256)]
        self._pieces = regex.compile(PIECE)
        self._special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._known: dict[str, bytes] = {}
        self._held, self._passed, self._remembered = 0, 0, remembered

    def _merge(self, data: bytes) -> list[int]:
        """The ids of ``data``, merged best pair first."""
        ids, rank = [self._byte_ids[b] for b in data], self._rank
        if len(ids) > _LONG:
            return self._merge_long(ids)
        while len(ids) > 1:
            best = min([rank[p] for p in zip(ids, ids[1:]) if p in rank], default=None)
            if best is None:
                break
            merged, at, out = best[1], 0, []
            while at < len(ids):
                if at + 1 < len(ids) and rank.get((ids[at], ids[at + 1])) == best:
                    out.append(merged)
                    at += 2
                else:
                    out.append(ids[at])
                    at += 1
            ids = out
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of pairs, for windows where rescanning would be quadratic."""
        n, rank = len(ids), self._rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in rank]
        heapq.heapify(heap)
        while heap:
            (_, merged), i, pair = heapq.heappop(heap)
            j = after[i] if ids[i] is not None else n
            if j >= n or (ids[i], ids[j]) != pair:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = merged, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (p := (ids[a], ids[b])) in rank:
                    heapq.heappush(heap, (rank[p], a, p))
        return [i for i in ids if i is not None]

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """The ids of one piece that arrives in ``chunks``, each emitted once it is final."""
        window, step = b"", 4 * (self.lookahead + self.longest)
        for chunk in chunks:
            for at in range(0, len(chunk), step):
                window += chunk[at:at + step]
                if len(window) < step:
                    continue
                final = 0
                for token in self._merge(window):
                    end = final + len(self.bytes_of[token])
                    if end > len(window) - self.lookahead:
                        break
                    yield token
                    final = end
                window = window[final:]
        yield from self._merge(window)

    def _piece(self, piece: str) -> bytes:
        """The ids of a piece that is complete, remembered while there is room."""
        data = piece.encode()
        whole = self.id_of.get(data)
        ids = np.array([whole] if whole is not None else [*self.stream((data,))], "<u4").tobytes()
        if self._held < self._remembered:
            self._known[piece] = ids
            self._held += len(piece)
        else:
            self._passed += len(piece)
        return ids

    def _ordinary(self, text: str, at: int, end: int) -> Iterator[bytes]:
        """The ids of ``text[at:end]`` in parts."""
        while at < end:
            if self._passed > self._remembered:
                self._known, self._held, self._passed = {}, 0, 0
            stop = min(at + WINDOW, end)
            pieces = self._pieces.findall(text, at, stop)
            if stop < end:  # the last two pieces may go on or be cut otherwise
                pieces = pieces[:-2]
                stop = at + sum(map(len, pieces))
            if pieces:
                parts = list(map(self._known.get, pieces))
                if None in parts:
                    parts = [self._piece(p) if ids is None else ids for p, ids in zip(pieces, parts)]
                yield b"".join(parts)
            else:  # a piece longer than the window
                stop = self._pieces.match(text, at, end).end()
                chunks = (text[i:min(i + WINDOW, stop)].encode() for i in range(at, stop, WINDOW))
                for ids in batched(self.stream(chunks), WINDOW):
                    yield np.array(ids, "<u4").tobytes()
            at = stop

    def encode_parts(self, text: str | None) -> Iterator[bytes]:
        """The ids of ``text`` (null: none) as little-endian 32-bit numbers, in parts; special tokens are recognised first."""
        text, at = text or "", 0
        for found in self._special.finditer(text) if self._special else ():
            yield from self._ordinary(text, at, found.start())
            yield self.special[found[0]].to_bytes(4, "little")
            at = found.end()
        yield from self._ordinary(text, at, len(text))

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text`` at once."""
        return np.frombuffer(b"".join(self.encode_parts(text)), "<u4")

    def decode(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of ids that arrive in ``parts``, each part's as soon as its characters are complete."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def streaming_bpe(path: str) -> StreamingBPE:
    """The encoder of this worker process for ``path``."""
    return StreamingBPE(path)


def bpe_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), decode the ids again and digest both.

    Returns doc_id, n_tokens, ids_sha256 (of little-endian unsigned 32-bit ids)
    and decoded_sha256 (of the decoded UTF-8 text). A null text counts as empty.
    Ids are digested and decoded part by part as the encoder emits them, so a very
    long text needs no more memory than itself. Null and repeated ids are kept, other
    columns are ignored, and an empty table gives no rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = streaming_bpe(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded, decoded, count = hashlib.sha256(), hashlib.sha256(), 0

                def emitted(text: str | None = text.as_py()) -> Iterator[list[int]]:
                    nonlocal count
                    for ids in bpe.encode_parts(text):
                        encoded.update(ids)
                        count += len(ids) // 4
                        yield np.frombuffer(ids, "<u4").tolist()

                for part in bpe.decode(emitted()):
                    decoded.update(part.encode())
                rows.append((doc, count, encoded.hexdigest(), decoded.hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _DIGEST.values())], names=list(_DIGEST))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
