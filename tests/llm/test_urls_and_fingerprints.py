"""URL verdicts along redirects, and fingerprints that follow edits."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm.fingerprints import compare_fingerprints, order_minhash, with_next_text
from quarry.llm.spans import BASE, mix, prefix_hashes, span_hashes
from quarry.llm.url_filter import judge_urls, page_links


def test_blocks_follow_links_and_allow_rules_win(spark):
    rules = [("block", "bad.test", "/"), ("allow", "bad.test", "/good/"), ("allow", "safe.test", "/")]
    urls = [
        "http://a.bad.test/x", "https://BAD.test/good/x", "http://notbad.test/", "http://alias.test/1", "http://alias.test/2/?utm_source=q",
        "http://safe.test/1", "http://other.test/", None, "no address", "", "http://alias.test/2", "http://alias.test/2",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, rule string").repartition(3)
    links = spark.createDataFrame(
        [("http://alias.test/1", "http://a.bad.test/x"), ("http://alias.test/2", "http://alias.test/1"), ("http://safe.test/1", "http://alias.test/1"), (None, "http://other.test/")],
        "source string, target string",
    )
    rows = {r.page_id: r for r in judge_urls(pages, links, rules).collect()}
    assert [rows[i].verdict for i in range(12)] == ["block", "allow", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "block", "block"]
    assert [rows[i].rule for i in (0, 1, 3, 5)] == ["bad.test/", "bad.test/good/", None, "safe.test/"]
    assert (rows[1].host, rows[1].path, rows[7].host, rows[8].path) == ("bad.test", "/good/x", "", "")
    assert judge_urls(pages.where("false"), links, rules).collect() == []
    assert judge_urls(pages, links.where("false"), rules).where("verdict = 'block'").count() == 1


def test_links_in_pages(spark):
    html = ["<link rel='canonical' href='/b'>", '<META http-equiv="refresh" content="0; url=http://x.test/c">', "<p>none</p>", None]
    pages = spark.createDataFrame([("http://x.test/a", h) for h in html], "url string, html string")
    assert sorted(r.target for r in page_links(pages).collect()) == ["http://x.test/b", "http://x.test/c"]


def test_likeness_falls_with_edits_and_changed_order(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    text = " ".join(words)
    others = {
        "same": text, "edited": " ".join(words[:150] + ["new"] + words[151:]), "turned": " ".join(words[150:] + words[:150]),
        "shuffled": " ".join(rng.sample(words, 300)), "foreign": "0123456789 " * 200, "empty": "",
    }
    docs = spark.createDataFrame([(text, *others.values()), (None, *["" for _ in others])], ["text", *others])
    rows = compare_fingerprints(docs, others=[*others]).collect()
    near = {c: rows[0][f"near_{c}"] for c in others}
    assert near["same"] == 1 and near["foreign"] == near["empty"] == 0 and rows[0].fingerprint == rows[0].same_fingerprint
    assert near["edited"] > 0.85 > near["turned"] > near["shuffled"]
    assert rows[1].near_same == 1 and rows[1].fingerprint == rows[1].empty_fingerprint
    assert compare_fingerprints(docs.where("false"), others=["same"]).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 300])
def test_next_texts(spark, n):
    ids = random.Random(n).sample(range(-500, 500), n)
    docs = spark.createDataFrame([(i, f"text {i}" if i % 5 else None, 0) for i in ids], "doc_id int, text string, next int").repartition(4)
    after = dict(zip(sorted(ids), sorted(ids)[1:] + sorted(ids)[:1]))
    text = lambda i: f"text {i}" if i % 5 else ""
    assert sorted(tuple(r) for r in with_next_text(docs).collect()) == sorted((i, text(i), text(after[i])) for i in ids)


def plain_order_minhash(text: str) -> list[tuple]:
    """The two least k-mers of each bin in text order, by the module's own hash of one k-mer."""
    data = np.frombuffer(text.encode(), np.uint8)
    seen, bins = Counter(), {}
    for place in range(max(len(data) - 4, 1) if len(data) else 0):
        kmer = data[place:place + 5]
        code = int(span_hashes(prefix_hashes(kmer), np.array([0]), np.array([len(kmer)]))[0]) >> 24
        numbered = int(mix(np.array([code * BASE + seen[code] & 0xFFFFFFFFFFFFFFFF], np.uint64))[0])
        seen[code] += 1
        bins.setdefault(numbered % 64, []).append((numbered >> 24, place))
    return [tuple(h for h, _ in sorted(sorted(bins[b])[:2], key=lambda x: x[1])) if b in bins else () for b in range(64)]


def test_fingerprints_agree_where_plain_ones_do():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abc ", k=n)) for n in (3, 40, 400)] + ["aaaaaaaaaaaaaaa", "é" * 9, ""]
    texts += [t[:len(t) // 2] + "x" + t[len(t) // 2:] for t in texts]
    found, plain = order_minhash(pa.array(texts)), [plain_order_minhash(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            assert (found[i] == found[j]).tolist() == [a == b for a, b in zip(plain[i], plain[j])]
