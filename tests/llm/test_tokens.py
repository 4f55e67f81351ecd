"""Token operators against the tokenizer libraries used directly."""

from __future__ import annotations

import hashlib
import os
import random
import weakref
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from corpus_pipeline import encode
from quarry.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks, token_round_trip, tokenizer_from_ranks
from quarry.llm import byte_bpe, chunk_cache, piece_bpe
from quarry.llm.token_files import add_checksum, document_token_index, read_token_files, write_token_files
from quarry.session import work_path

PIECES = [
    "a", "b", "-", "--", "=", "  ", " ", "\n", "\t", "é", "ñ", "'s", "1", "23", "the", "The", "и", "中", "🙂", "́",
    "*", "&&&", "\x1c", "\x85", "　", "\r\n", "aaaa", "_", "....", "<|endoftext|>", " ", " word", "I'LL",
]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(5)
    made = ["".join(rng.choices(PIECES, k=rng.randint(0, 60))) for _ in range(400)]
    return [None, "", " ", "word " * 30_000, "x" * 50_000, *made, *made[:20]]


@pytest.fixture(scope="module")
def ranks() -> dict:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_matches_tiktoken_and_decodes(spark, texts, ranks):
    direct = tiktoken.Encoding("direct", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = tokenizer_from_ranks(ranks)
    docs = spark.createDataFrame([(i, t, "own column") for i, t in enumerate(texts)], "n int, text string, ids string").repartition(3)
    encoded = encode_texts(docs, tokenizer, char_starts="at", checksum="sum")
    assert encoded.columns == ["n", "text", "ids", "at", "sum"]
    rows = decode_ids(encoded, tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.n] or ""
        assert row.ids == direct.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row["sum"] == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
        assert row.at == direct.decode_with_offsets(row.ids)[1]


def test_a_worker_keeps_no_tokens_of_past_tasks(ranks):
    cache = byte_bpe.chunk_cache(tokenizer_from_ranks(ranks))
    gone = weakref.ref(cache)
    del cache
    assert gone() is None


def test_pieces_match_sentencepiece_and_decode(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    direct = sentencepiece.SentencePieceProcessor(model_proto=model)
    more = ["a" + " " * n + "b" for n in range(40)] + ["▁ ▁▁  x▁ y", "\x00a", "<s></s><unk><0x41>", "文" * 3000]
    docs = spark.createDataFrame([(i, t, "own column") for i, t in enumerate(texts + more)], "n int, text string, ids string").repartition(3)
    rows = piece_bpe.decode_ids(piece_bpe.encode_texts(docs, model), model).collect()
    assert len(rows) == len(texts + more)
    for row in rows:
        assert row.ids == direct.encode((texts + more)[row.n] or "")
        assert row.decoded == direct.decode(row.ids)


def test_models_that_change_texts_are_refused():
    proto = piece_bpe.sentencepiece_model_pb2.ModelProto()
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="changes texts"):
        piece_bpe.read_prefix_table(proto.SerializeToString())


def test_long_texts_are_looked_up_in_pieces(monkeypatch):
    monkeypatch.setattr(chunk_cache, "SMALL_BYTES", 16)
    words = [f"w{i % 37}" * (1 + i % 9) for i in range(500)]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    cache = chunk_cache.ChunkCache(lambda texts: [[int(w.split("w")[1]), len(w)] for w in texts], 64)
    ids, counts = cache.lookup(data, ends - [len(w) for w in words], ends)
    assert ids.tolist() == [n for i, w in enumerate(words) for n in (i % 37, len(w))] and counts.tolist() == [2] * 500


def test_last_stage_decodes_what_it_encoded(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = encode(spark, docs, "").collect()
    assert len(rows) == len(texts)
    assert all(r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in rows)


def test_unknown_ids_are_refused(spark, ranks):
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids(spark.createDataFrame([([10 ** 6],)], "ids array<int>"), tokenizer_from_ranks(ranks)).collect()


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_keep_order_and_ids(spark, texts, encoding):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    direct = Tokenizer.from_str(tokenizer)
    direct.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(5)
    path = work_path(spark, "token-files")
    write_token_files(docs, path, tokenizer, end_id=1, keep=["part"], encoding=encoding)
    tokens = read_token_files(spark, path)
    start = 0
    rows = add_checksum(tokens, checksum="crc").join(tokens.select("doc_id", "ids"), "doc_id").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row in rows:
        want = direct.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert row.ids == want and row.start == start and row.n_tokens == len(want)
        assert row.crc == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    plan = tokens.select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan  # counts are read without the ids


def test_empty_and_repeated_rows(spark, ranks):
    tokenizer = tokenizer_from_ranks(ranks)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, tokenizer, char_starts="at"), tokenizer).collect() == []
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = file.read()
    for rows, starts in (([], []), ([(None, "a"), (7, "a"), (7, "a"), (None, None)], [0, 1, 3, 5])):
        path = work_path(spark, "token-files")
        write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, words, end_id=1)
        found = sorted(r.start for r in read_token_files(spark, path).collect())
        assert len(found) == len(starts) and (not starts or found[-1] in (5, 6))


def test_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert token_round_trip(spark, folder).count() == count
    assert document_token_index(spark, folder).count() == count
    assert piece_bpe.piece_round_trip(spark, folder).count() == count
