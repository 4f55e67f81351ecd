"""SentencePiece BPE by prefix tables: texts to piece ids, and ids back to text.

BPE gives every prefix of a text exactly one last token, whatever follows.  An
automaton finds the pieces that end at each character; the one that may follow the
last token before it is the last token there.  The ids are then read off backwards,
so the time grows with the length of a text, also where it has no spaces.

Two tokens may stand side by side if no merge across their border would have come
before those inside them.  Only the symbols that touch the border matter: each token
keeps the ones at its left and right edge, with the rank of the merge that ends them.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from quarry.llm.chunk_cache import ChunkCache
from quarry.llm.spans import SMALL_BYTES, extended, slices, text_bytes
from quarry.sources.tables import read_table

#: The character that stands for a space inside pieces.
SPACE = "▁"

#: Rows decoded at once.
DECODED_ROWS = 200

_cache: dict[int, ChunkCache] = {}


class PrefixTable:
    """The pieces of a BPE model, ready to encode any text from left to right."""

    def __init__(self, pieces: dict[str, int], ranks: dict[str, float], byte_ids: list[int]):
        """``pieces`` gives ids, ``ranks`` the order of merges (lowest first), ``byte_ids`` the ids of single bytes."""
        self.ids, self.byte_ids = pieces, byte_ids
        self.ranks: dict[str, float] = {}
        self.left = {p: ((p, math.inf),) for p in pieces if len(p) == 1}
        self.right = dict(self.left)
        for piece in sorted((p for p in pieces if len(p) > 1), key=lambda p: (ranks[p], len(p))):
            self._add(piece, ranks[piece])
        self.automaton = ahocorasick.Automaton()
        for piece in self.left:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        #: Whether a space always starts a token, so that texts can be cut before it.
        self.cuts_at_spaces = not any(SPACE in p.lstrip(SPACE) for p in self.left)

    def _add(self, piece: str, rank: float) -> None:
        """Find the two tokens whose merge gives ``piece``; one that no merges lead to is never used."""
        for i in range(1, len(piece)):
            a, b = piece[:i], piece[i:]
            if a in self.left and b in self.left and self.may_follow(a, b):
                self.left[piece] = (*self.left[a][:-1], (a, rank), (piece, math.inf))
                self.right[piece] = (*self.right[b][:-1], (b, rank), (piece, math.inf))
                self.ranks[piece] = rank
                return

    def may_follow(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b``, side by side, both stay as they are."""
        before, after = self.right[a], self.left[b]
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = before[i], after[j]
            across = self.ranks.get(x + y, math.inf)
            if across < x_ends and across <= y_ends:  # of equal ranks, the leftmost merge comes first
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    #: The same for whole vocabularies, with the last pairs remembered: text repeats most of them.
    stay_apart = lru_cache(maxsize=1 << 17)(may_follow)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, in which ``SPACE`` stands for each space."""
        last: list[str | None] = [None] * (len(text) + 1)  # None after a character that no piece has
        for end, piece in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - len(piece)
                if start == 0 or last[start] is None or self.stay_apart(last[start], piece):
                    last[end + 1] = piece
        found, end = [], len(text)
        while end:
            piece = last[end]
            if piece is None:
                found += [self.byte_ids[b] for b in reversed(text[end - 1].encode())]
                end -= 1
            else:
                found.append(self.ids[piece])
                end -= len(piece)
        return found[::-1]


def read_prefix_table(model: bytes) -> PrefixTable:
    """The prefix table of a SentencePiece model file's content.

    Only BPE models that leave the text as it is, but for one space before it, and that
    spell unknown characters as bytes are accepted; any other model is a ``ValueError``.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules, kinds = proto.normalizer_spec, proto.SentencePiece
    plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
    if not (plain and rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model changes texts before it encodes them")
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
        raise ValueError("not a BPE model with single bytes for unknown characters")
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
        raise ValueError("the model has pieces defined by users or out of use")
    normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    ranks = {p: -proto.pieces[i].score for p, i in normal.items()}
    return PrefixTable(normal, ranks, [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE])


def stretches(data: np.ndarray, offsets: np.ndarray, at_spaces: bool) -> np.ndarray:
    """Where texts can be cut without changing their ids: at each row and, if allowed, before the
    first of some spaces.  Byte 0x81 ends the character that stands for a space."""
    rows = offsets[:-1][np.diff(offsets) > 0]
    if not at_spaces:
        return rows
    before = data[:-1]
    return np.union1d(np.flatnonzero((data[1:] == 0x20) & (before != 0x20) & (before != 0x81)) + 1, rows)


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the piece ids of ``text`` as column ``ids`` (array of int), in place of one of that name.

    Null counts as empty, which has no ids.  No begin or end ids are added, and names of
    special pieces within a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_prefix_table(model))  # one vocabulary: a few megabytes
    kept = [c for c in docs.columns if c != ids]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        if id(table) not in _cache:
            _cache.clear()
            _cache[id(table)] = ChunkCache(lambda texts: [table.encode(t.replace(" ", SPACE)) for t in texts])
        cache = _cache[id(table)]
        for batch in slices(batches, text, size=SMALL_BYTES):
            column = batch.column(text).fill_null("")
            data, rows = text_bytes(pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise("", column, " ")))
            starts = stretches(data, rows, table.cuts_at_spaces)
            found, counts = cache.lookup(data, starts, np.append(starts[1:], len(data)))
            ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, rows)].astype(np.int32)
            out = pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [out], kept + [ids])

    return docs.mapInArrow(encode, extended(docs, kept, {ids: "array<int>"}))


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the piece ids in ``ids`` stand for as column ``decoded``; null gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != decoded]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(start, DECODED_ROWS)
                flat = part.column(ids).flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(part.column(ids).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                texts = [processor.decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(texts, pa.string())], kept + [decoded])

    return docs.mapInArrow(decode, extended(docs, kept, {decoded: "string"}))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and checksums of the ids, as text, and of the decoded text."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    spelled = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_ids(encode_texts(docs, model).drop("text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(spelled, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
