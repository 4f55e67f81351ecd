"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

The vocabulary is a rank file (a base64 token and its rank on each line).  The
``tokenizers`` library does the merging over Arrow batches; every byte stands for
one printable character there, and decoding reverses that table.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from quarry.llm.chunk_cache import ChunkCache
from quarry.llm.spans import SMALL_BYTES, WHITE, extended, ragged, slices, text_bytes
from quarry.sources.tables import read_table

#: How texts are cut before merging; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Lead bytes of the characters among which Unicode's other white space lies.
MAYBE_WHITE_2, MAYBE_WHITE_3 = [0xC2], [0xE1, 0xE2, 0xE3]

#: Ids decoded at once.
DECODED_IDS = 1 << 18


def byte_characters() -> list[str]:
    """The character for each byte: itself if it prints, else the next unused one from 256 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """A tokenizer (as JSON) that joins, time and again, the neighbours whose union has the lowest rank."""
    names = byte_characters()
    spelled = {token: "".join(names[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:i]], spelled[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer.to_str()


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of each token id, by the reversed byte table; empty for unused ids."""
    byte = {character: b for b, character in enumerate(byte_characters())}
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab(with_added_tokens=False)
    tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for spelled, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in spelled)
    return tokens


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the text can be cut without changing its tokens: at each row, and before
    a space between two characters that are surely not white space."""
    at = np.flatnonzero(data[1:-1] == 0x20) + 1
    before, after = data[at - 1], data[at + 1]
    unsafe = WHITE[before] | WHITE[after] | np.isin(after, MAYBE_WHITE_2 + MAYBE_WHITE_3)
    wide = np.flatnonzero(before >= 0x80)
    unsafe[wide] |= np.isin(data[at[wide] - 2], MAYBE_WHITE_2) | np.isin(data[at[wide] - 3], MAYBE_WHITE_3)
    return np.union1d(at[~unsafe], offsets[:-1][np.diff(offsets) > 0])


def chunk_cache(tokenizer: str) -> ChunkCache:
    """A cache for one task.  Workers outlive their tasks, so one kept for the next would take memory from whatever runs there."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True
    return ChunkCache(lambda texts: [e.ids for e in loaded.encode_batch_fast(texts, add_special_tokens=False)])


def encode_texts(
    docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
    char_starts: str | None = None, checksum: str | None = None,
) -> DataFrame:
    """Add the token ids of ``text`` as column ``ids`` (array of int); null counts as empty.

    ``tokenizer`` is a byte-level BPE tokenizer as JSON.  ``char_starts`` names a
    column for the position of the character in which each token starts (several
    tokens may share one character), ``checksum`` one for the SHA-256 of the ids as
    little-endian 32-bit integers.  Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary: a few megabytes
    new = {ids: "array<int>"} | ({char_starts: "array<int>"} if char_starts else {}) | ({checksum: "string"} if checksum else {})
    kept = [c for c in docs.columns if c not in new]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = chunk_cache(shared.value)
        lengths = np.array([len(t) for t in token_bytes(shared.value)], np.int64) if char_starts else None
        for batch in slices(batches, text, size=SMALL_BYTES):
            data, rows = text_bytes(batch.column(text))
            starts = chunk_starts(data, rows)
            found, counts = cache.lookup(data, starts, np.append(starts[1:], len(data)))
            ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, rows)].astype(np.int32)
            columns = [pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int32)))]
            if char_starts:
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                first = np.concatenate([character, [0]])[rows[:-1]]
                place = character[np.cumsum(lengths[found]) - lengths[found]] - np.repeat(first, np.diff(ends))
                columns.append(pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32))))
            if checksum:
                little = found.astype("<u4")
                columns.append(pa.array([hashlib.sha256(little[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])], pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, kept + [*new])

    return docs.mapInArrow(encode, extended(docs, kept, new))


def short_lists(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``DECODED_IDS`` ids."""
    for batch in batches:
        ends = np.cumsum(batch.column(column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // DECODED_IDS)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield batch.slice(a, b - a)


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in ``ids`` stand for as binary column ``decoded``.

    Bytes, not text: a token may hold part of a character, so only a whole sequence
    need be valid UTF-8.  Null gives no bytes; an id outside the vocabulary is an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))
    kept = [c for c in docs.columns if c != decoded]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.array([len(t) for t in shared.value], np.int64)
        pool = np.frombuffer(b"".join(shared.value), np.uint8)
        starts = np.cumsum(counts) - counts
        for batch in short_lists(batches, ids):
            column = batch.column(ids)
            flat = column.flatten().to_numpy(zero_copy_only=False)
            if len(flat) and not (0 <= flat.min() and flat.max() < len(counts) and counts[flat].all()):
                raise ValueError(f"{ids} holds a token id that is not in the vocabulary")
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            edges = np.concatenate([[0], np.cumsum(counts[flat])])[ends].astype(np.int32)
            pieces = [flat[a:a + DECODED_IDS] for a in range(0, len(flat), DECODED_IDS)]
            data = np.concatenate([pool[ragged(starts[piece], counts[piece])] for piece in pieces] or [pool[:0]])
            out = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(edges), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [out], kept + [decoded])

    return docs.mapInArrow(decode, extended(docs, kept, {decoded: "binary"}))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and checksums of ids and bytes."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = tokenizer_from_ranks(read_ranks(path))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, tokenizer, checksum="ids_sha256").drop("text")
    return decode_ids(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )
