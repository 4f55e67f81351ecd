"""Language identification with a linear-chain conditional random field.

Every word gets a language.  Its spelling speaks for some of them (affixes, letter
n-grams and the word itself), and learned transitions say how likely the language is to
change between words, so a text may switch languages.  Forward-backward gives each word's
probabilities; their mean over a text is its language profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import BASE, LOWER, SMALL_BYTES, extended, mix, prefix_hashes, ragged, slices, span_hashes, text_bytes, word_spans
from quarry.sources.tables import read_table

UNKNOWN = "und"
#: Different labelled texts for each language, about, that the model is fitted on.
TRAIN_PER_LANGUAGE = 400
#: Longer texts (bytes) are not used for fitting.
TRAIN_TEXT_BYTES = 1 << 20

BUCKETS = 1 << 16
#: Words handled in a row; the blocks of all texts advance together.
BLOCK = 128
#: Words in a training sequence, and in each stretch of one language in it.
SEQUENCE, STRETCH = 64, 16

LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class Field(NamedTuple):
    """A fitted model."""

    languages: list[str]
    weights: np.ndarray  #: score of each feature bucket for each language
    transitions: np.ndarray  #: score of each language after each other one


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words, where each word's begin, and the word offsets of the rows."""
    data, rows = text_bytes(column)
    data = LOWER[data]
    starts, ends, words = word_spans(data, rows, LETTERS)
    sums, size = prefix_hashes(data), ends - starts
    grams = np.maximum(size - 2, 0)
    at = ragged(starts, grams)
    kinds = [span_hashes(sums, starts, ends)]
    for n in (1, 2, 3):
        kinds += [span_hashes(sums, starts, np.minimum(starts + n, ends)), span_hashes(sums, np.maximum(ends - n, starts), ends)]
    firsts = np.cumsum(grams + len(kinds)) - (grams + len(kinds))
    out = np.empty(int(grams.sum()) + len(kinds) * len(starts), np.int64)
    for i, hashes in enumerate(kinds):
        out[firsts + i] = (mix(hashes + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int64)
    out[ragged(firsts + len(kinds), grams)] = (mix(span_hashes(sums, at, at + 3) + np.uint64(99)) % np.uint64(BUCKETS)).astype(np.int64)
    return out, firsts, words


def emissions(buckets: np.ndarray, firsts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How well each word suits each language: 1 for the best, less for the others."""
    if not len(firsts):
        return np.ones((0, weights.shape[1]))
    counts = np.diff(np.append(firsts, len(buckets)))
    # A language at a time: the weights of all features at once would take several times the text's memory.
    sums = np.stack([np.add.reduceat(own[buckets], firsts) for own in np.ascontiguousarray(weights.T)], axis=1)
    scores = sums / np.sqrt(counts)[:, None]
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def normal(x: np.ndarray, axes: int = 1) -> np.ndarray:
    return x / x.sum(axis=tuple(range(-axes, 0)), keepdims=True)


def profiles(fits: np.ndarray, words: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Mean probability of each language over the words of each row; zeros for rows without words.

    Texts are cut into blocks.  The product of a block's steps carries messages across
    it, so all blocks advance word by word at once, and rows block by block.
    """
    n, k = len(words) - 1, len(transitions)
    lengths, step = np.diff(words), np.exp(transitions)
    blocks = -(-lengths // BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    row_of = np.repeat(np.arange(n), blocks)
    begin = words[:-1][row_of] + (np.arange(first[-1]) - first[:-1][row_of]) * BLOCK
    size = np.minimum(words[1:][row_of] - begin, BLOCK)
    padded = np.ones((len(begin), BLOCK, k))
    inside = np.arange(BLOCK) < size[:, None]
    padded[inside] = fits[ragged(begin, size)]

    across = np.broadcast_to(np.eye(k), (len(begin), k, k)).copy()
    for t in range(int(size.max(initial=0))):
        live = inside[:, t]
        across[live] = normal((across[live] @ step) * padded[live, t][:, None, :], 2)
    ahead, behind = np.full((len(begin), k), 1 / k), np.full((len(begin), k), 1 / k)
    for b in range(1, int(blocks.max(initial=0))):
        here = first[:-1][blocks > b] + b
        ahead[here] = normal(np.einsum("bi,bij->bj", ahead[here - 1], across[here - 1]))
        here = first[1:][blocks > b] - 1 - b
        behind[here] = normal(np.einsum("bij,bj->bi", across[here + 1], behind[here + 1]))
    forward = np.empty_like(padded)
    for t in range(int(size.max(initial=0))):
        live = inside[:, t]
        ahead[live] = normal((ahead[live] @ step) * padded[live, t])
        forward[:, t] = ahead
    total = np.zeros((len(begin), k))
    for t in range(int(size.max(initial=0)) - 1, -1, -1):
        live = inside[:, t]
        total[live] += normal(forward[live, t] * behind[live])
        behind[live] = normal((padded[live, t] * behind[live]) @ step.T)
    out = np.zeros((n, k))
    np.add.at(out, row_of, total)
    return out / np.maximum(lengths, 1)[:, None]


def features_in_pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``features`` of all texts, found for a few at a time, which takes much less memory."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
    parts = [features(part.column("text")) for part in slices(iter([batch]), "text", size=SMALL_BYTES)]
    if not parts:
        return features(batch.column("text"))
    before = np.cumsum([[0, 0], *[[len(buckets), words[-1]] for buckets, _, words in parts]], axis=0)
    return (
        np.concatenate([buckets for buckets, _, _ in parts]),
        np.concatenate([firsts + b for (_, firsts, _), (b, _) in zip(parts, before)]),
        np.concatenate([[0], *[words[1:] + w for (_, _, words), (_, w) in zip(parts, before)]]),
    )


def fit_field(texts: list[str], languages: list[str], epochs: int = 4, rate: float = 0.3) -> Field:
    """Fit the model on texts in one language each.

    Stretches of different texts are strung together, so that the model sees changes
    of language.  Gradient steps follow the difference between the given languages
    and those that forward-backward expects.
    """
    names = sorted(set(languages))
    k = max(len(names), 1)
    buckets, firsts, words = features_in_pieces(texts)
    bounds = np.append(firsts, len(buckets))
    labels = np.repeat(np.searchsorted(names, languages) if names else np.zeros(0, np.int64), np.diff(words))
    weights, transitions = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k))
    seen, moved = np.full((BUCKETS, k), 1e-2, np.float32), np.full((k, k), 1e-2)
    rng = np.random.default_rng(0)
    stretches = np.concatenate([np.arange(a, b - STRETCH + 1, STRETCH) for a, b in zip(words[:-1], words[1:])] or [np.zeros(0)]).astype(np.int64)
    per = SEQUENCE // STRETCH
    for _ in range(epochs if k > 1 else 0):
        order = rng.permutation(stretches)
        order = order[:len(order) // per * per].reshape(-1, per)
        for batch in np.array_split(order, max(1, len(order) // 128)):
            at = (batch[:, :, None] + np.arange(STRETCH)).reshape(len(batch), SEQUENCE)
            if not len(at):
                continue
            counts = (bounds[at.ravel() + 1] - bounds[at.ravel()])
            used = buckets[ragged(bounds[at.ravel()], counts)]
            starts = np.cumsum(counts) - counts
            fits = emissions(used, starts, weights).reshape(*at.shape, k)
            truth = np.eye(k)[labels[at]]
            step = np.exp(transitions)
            forward, behind = np.empty_like(fits), np.full((len(at), k), 1 / k)
            ahead = np.full((len(at), k), 1 / k)
            for t in range(SEQUENCE):
                forward[:, t] = ahead = normal((ahead @ step) * fits[:, t])
            error, turns = np.empty_like(fits), np.zeros((k, k))
            for t in range(SEQUENCE - 1, -1, -1):
                error[:, t] = truth[:, t] - normal(forward[:, t] * behind)
                if t:
                    pair = normal(forward[:, t - 1][:, :, None] * step * (fits[:, t] * behind)[:, None, :], 2)
                    turns += np.einsum("bi,bj->ij", truth[:, t - 1], truth[:, t]) - pair.sum(axis=0)
                behind = normal((fits[:, t] * behind) @ step.T)
            slope = np.zeros_like(weights)
            shares = np.repeat(error.reshape(-1, k) / np.sqrt(counts)[:, None], counts, axis=0)
            for y in range(k):
                slope[:, y] = np.bincount(used, shares[:, y], BUCKETS)
            seen += slope ** 2
            weights += rate * slope / np.sqrt(seen)
            moved += turns ** 2
            transitions += rate * turns / np.sqrt(moved)
    return Field(names, weights, transitions)


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = TRAIN_PER_LANGUAGE) -> Field:
    """Fit the model on about ``per_language`` different texts of each language, drawn by a hash."""
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.octet_length(text).alias("size"))
    rows = rows.where((F.col("size") <= TRAIN_TEXT_BYTES) & F.col("lang").isNotNull())
    share = F.lit(0.0)
    for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect():  # one row per language
        share = F.when(F.col("lang") == r.lang, min(1.0, per_language / r.n)).otherwise(share)
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text", "lang").distinct().collect()
    drawn.sort()
    return fit_field([r.text for r in drawn], [r.lang for r in drawn])


def identify_languages(docs: DataFrame, field: Field, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language with the largest share of ``text``, and ``score``, that share.

    A null text and one without letters are ``und`` with score 0.  Columns of ``docs``
    with these names are replaced.
    """
    new = {"lang_pred": "string", "score": "double"}
    kept = [c for c in docs.columns if c not in new]
    shared = docs.sparkSession.sparkContext.broadcast(field)  # BUCKETS weights for each language
    names = [*field.languages, UNKNOWN]
    docs = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("__letters"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, size=SMALL_BYTES):
            buckets, firsts, words = features(batch.column(text))
            shares = profiles(emissions(buckets, firsts, shared.value.weights), words, shared.value.transitions)
            known = batch.column("__letters").to_numpy(zero_copy_only=False) & (len(names) > 1)
            best = np.where(known, shares.argmax(axis=1), len(names) - 1)
            columns = [pa.array([names[i] for i in best.tolist()], pa.string()), pa.array(np.where(known, np.minimum(shares.max(axis=1), 1.0), 0.0))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, kept + [*new])

    return docs.mapInArrow(label, extended(docs, kept, new))


def keep_identified(docs: DataFrame, text: str = "text", language: str = "lang", least: float = 0.3) -> DataFrame:
    """The documents with letters of which one language makes up at least the share ``least``, columns unchanged.

    The languages are learned from those documents that name theirs.  If none does,
    nothing tells languages apart, and every document with letters is kept.
    """
    field = fit_languages(docs, text, language)
    if not field.languages:
        return docs.where(docs[text].rlike(r"\p{L}"))
    # Texts are most of the data, so they travel to the workers once: beside the other columns, not also among them.
    others = [c for c in docs.columns if c != text]
    packed = docs.select(F.struct(*[docs[c] for c in others]).alias("document"), docs[text].alias("text"))
    found = identify_languages(packed, field).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return found.select(*[(F.col("text") if c == text else F.col("document").getField(c)).alias(c) for c in docs.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document from a model that has not seen a quarter of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    field = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), field).drop("text")
