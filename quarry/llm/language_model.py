"""Language-model scores from a hashed maximum-entropy model.

The chance of a word is that of its class times those of the branches that lead to it in
the tree of its class.  Each is a softmax over weights of the words before it: single ones,
a pair, and ones with gaps, hashed into buckets whose number follows the vocabulary.
Frequent words hang near the root.  Every task improves the weights by gradient steps on
its share of the corpus; the results are averaged.  Words seen too seldom to learn where
they stand share a leaf of their class and are told apart by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.spans import SMALL_BYTES, BASE, LOWER, WHITE, extended, mix, prefix_hashes, slices, span_hashes, text_bytes, word_spans
from quarry.session import checkpoint_root
from quarry.sources.tables import read_table

#: Word classes (by the first two letters), and branches at every node of their trees.
CLASSES, BRANCHES = 64, 32
#: Buckets for the hashed features of the classes, and the most for those of the nodes.
BUCKETS, NODE_BUCKETS = 1 << 14, 1 << 17
#: Occurrences from which on a word has a leaf of its own.
COMMON = 4
#: Counts that every task gets; those of rarer words are joined.
KNOWN = 200_000
BATCH = 8192
#: Tokens that a task learns from, about: enough that its weights are small beside them.
TASK_TOKENS = 2_000_000
#: The token that ends every text, and stands before its first word.
END = np.uint64(0x5851F42D4C957F2D)
CHUNKS = 64


class Vocabulary(NamedTuple):
    """What is counted in the training texts: totals, and the most frequent tokens."""

    total: int
    distinct: int
    tokens: np.ndarray  #: sorted hashes
    counts: np.ndarray
    leaves: np.ndarray  #: row in ``paths`` of each token
    paths: np.ndarray  #: branches (node * BRANCHES + branch) from the root to each leaf, then -1; last come the leaves of other words, one a class
    rest: np.ndarray  #: for each class, counts plus distinct tokens of its other words, plus one for unseen tokens
    sizes: np.ndarray  #: for each branch of each node, counts plus distinct tokens below it


class Model(NamedTuple):
    """Weights of hashed features and biases: of the classes, and of the branches of the nodes."""

    classes: np.ndarray
    class_bias: np.ndarray
    nodes: np.ndarray
    node_bias: np.ndarray


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token (each text ends with ``END``), and the rows' offsets."""
    data, rows = text_bytes(column)
    data = LOWER[data]
    starts, ends, words = word_spans(data, rows, ~WHITE)
    second = np.where(ends - starts > 1, np.append(data, 0)[starts + 1], 0).astype(np.uint64)
    kinds = (mix(data[starts].astype(np.uint64) * np.uint64(256) + second) % np.uint64(CLASSES)).astype(np.int64)
    tokens = np.insert(span_hashes(prefix_hashes(data), starts, ends), words[1:], END)
    return tokens, np.insert(kinds, words[1:], 0), words + np.arange(len(words))


def history(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashed features of every token: the three words before it, and the last two as a pair."""
    place = np.arange(len(tokens)) - np.repeat(rows[:-1], np.diff(rows))
    before = []
    for gap in (1, 2, 3):
        moved = np.full(len(tokens), END)
        moved[gap:] = tokens[:-gap] if len(tokens) > gap else moved[gap:]
        before.append(np.where(place >= gap, moved, END))
    pair = mix(before[0] * np.uint64(BASE) + before[1])
    return np.array([mix(h + np.uint64(i)) for i, h in enumerate([*before, pair])])


def known_tokens(vocabulary: Vocabulary, tokens: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count of each token, 0 where it is not at hand, and its row in ``paths``."""
    others = len(vocabulary.paths) - CLASSES + kinds
    if not len(vocabulary.tokens):
        return np.zeros(len(tokens), np.int64), others
    at = np.minimum(np.searchsorted(vocabulary.tokens, tokens), len(vocabulary.tokens) - 1)
    found = vocabulary.tokens[at] == tokens
    return np.where(found, vocabulary.counts[at], 0), np.where(found, vocabulary.leaves[at], others)


def softmax(scores: np.ndarray) -> np.ndarray:
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def class_chances(model: Model, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of every class after each history, and the weights' rows that were used."""
    used = (hashed % np.uint64(len(model.classes))).astype(np.uint16)
    return softmax(model.class_bias + sum(model.classes[u] for u in used)), used


def branch_chances(model: Model, hashed: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of every branch of the ``nodes`` after each history, and the weights' rows that were used.

    Features are the last word, the one before it, and both as a pair.
    """
    salt = nodes.astype(np.uint64) * np.uint64(BASE)
    used = (((hashed[[0, 1, 3]] ^ salt) * np.uint64(BASE) >> np.uint64(32)) % np.uint64(len(model.nodes))).astype(np.int32)
    return softmax(model.node_bias[nodes] + sum(model.nodes[u] for u in used)), used


def add_rows(target: np.ndarray, index: np.ndarray, rows: np.ndarray, seen: np.ndarray, rate: float) -> None:
    """One AdaGrad step: sum the rows by index and move the target rows, each by its own pace."""
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    slope = np.add.reduceat(rows[order], first, axis=0)
    at = index[first]
    pace = seen[at] + slope * slope
    seen[at] = pace
    target[at] += rate * slope / np.sqrt(pace)


def improve(model: Model, paces: Model, tokens: np.ndarray, kinds: np.ndarray, paths: np.ndarray, rows: np.ndarray, rate: float = 0.3) -> None:
    """Gradient steps over a stretch of the corpus, in place."""
    hashed = history(tokens, rows)
    for a in range(0, len(tokens), BATCH):
        here = slice(a, a + BATCH)
        token, level = np.nonzero(paths[here] >= 0)
        nodes, branches = np.divmod(paths[here][token, level], BRANCHES)
        for (chances, used), right, weights, seen in (
            (class_chances(model, hashed[:, here]), kinds[here], model.classes, paces.classes),
            (branch_chances(model, hashed[:, here][:, token], nodes), branches, model.nodes, paces.nodes),
        ):
            np.negative(chances, out=chances)
            chances[np.arange(len(right)), right] += 1
            for u in used:
                add_rows(weights, u, chances, seen, rate)


def count_tokens(texts: DataFrame) -> DataFrame:
    """Occurrences of every token in column ``text``: ``token`` (hash), ``kind`` (class) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", size=SMALL_BYTES):
            tokens, kinds, _ = token_stream(batch.column("text"))
            found, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(kinds[first].astype(np.int32)), pa.array(n)], ["token", "kind", "n"])

    return texts.mapInArrow(count, "token long, kind int, n long").groupBy("token").agg(F.min("kind").alias("kind"), F.sum("n").alias("n"))


def vocabulary_of(counts: DataFrame, known: int = KNOWN) -> Vocabulary:
    """Totals, and the counts of up to ``known`` of the most frequent tokens."""
    sizes = counts.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*").alias("types"), F.sum("n").alias("n")).collect()
    sizes.sort(reverse=True)
    fit = np.cumsum([r.types for r in sizes]) <= known
    least = 2 ** min([r.power for r, f in zip(sizes, fit) if f], default=63)
    top = counts.where(F.col("n") >= least).toArrow() if fit.any() else None  # at most ``known`` rows
    tokens, kinds, n = (top.column(c).to_numpy() if top else np.zeros(0, np.int64) for c in ("token", "kind", "n"))
    rest = np.ones(CLASSES)
    for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        own = (kinds == r.kind) & (n >= COMMON)
        rest[r.kind] += r.n + r.types - n[own].sum() - own.sum()
    order = np.argsort(tokens.view(np.uint64))
    tokens, kinds, n = tokens.view(np.uint64)[order], kinds[order], n[order]
    own = n >= COMMON
    leaves = np.where(own, np.cumsum(own) - 1, own.sum() + kinds)
    paths, below = tree_paths(np.append(kinds[own], np.arange(CLASSES)), np.append(n[own] + 1, rest))
    return Vocabulary(sum(r.n for r in sizes), sum(r.types for r in sizes), tokens, n, leaves, paths, rest, below)


def tree_paths(kinds: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hang the words of every class into a tree: each one's branches from the root, and the sizes below all branches.

    The largest words of a class hang at its root, whose last branch leads to a tree of
    equal depth with all others.
    """
    order = np.lexsort((-sizes, kinds))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.searchsorted(kinds[order], kinds[order])
    many = np.bincount(kinds, minlength=CLASSES)[kinds]
    at_root = (place < BRANCHES - 1) | (many <= BRANCHES)
    paths = [kinds * BRANCHES + np.where(at_root, place, BRANCHES - 1)]
    place, many, first = place - BRANCHES + 1, many - BRANCHES + 1, CLASSES
    depth = np.ceil(np.log(np.maximum(many, 2)) / np.log(BRANCHES) - 1e-9).astype(np.int64)
    for level in range(1, 1 + depth[~at_root].max(initial=0)):
        inside = ~at_root & (level <= depth)
        digits = place // BRANCHES ** np.maximum(depth - level, 0)
        nodes, numbers = np.unique((digits // BRANCHES * CLASSES + kinds)[inside], return_inverse=True)
        path = np.full(len(kinds), -1)
        path[inside] = (first + numbers) * BRANCHES + digits[inside] % BRANCHES
        paths.append(path)
        first += len(nodes)
    below = sum(np.bincount(path[path >= 0], sizes[path >= 0], first * BRANCHES) for path in paths)
    return np.stack(paths, axis=1).astype(np.int32), below.reshape(first, BRANCHES)


def first_model(vocabulary: Vocabulary) -> Model:
    """A model that knows only how frequent classes and words are."""
    buckets = 1 << int(np.clip(np.ceil(np.log2(4 * vocabulary.distinct + 1)), 10, np.log2(NODE_BUCKETS)))
    return Model(
        np.zeros((BUCKETS, CLASSES), np.float32), np.log(vocabulary.sizes[:CLASSES].sum(axis=1)).astype(np.float32),
        np.zeros((buckets, BRANCHES), np.float32), np.log(np.maximum(vocabulary.sizes, 1e-9)).astype(np.float32),
    )


def fit_model(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Fit on all of column ``text``: every task starts from the counts and passes over its
    texts once; the weights are averaged, each task's by the tokens it has seen."""
    start = first_model(vocabulary)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, start))  # bounded by KNOWN, BUCKETS and NODE_BUCKETS
    columns = ["chunk", "tokens", "weights"]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value[0], Model(*(w.copy() for w in shared.value[1]))
        paces, seen = Model(*(np.full_like(w, 1.0) for w in model)), 0
        for batch in slices(batches, "text", size=SMALL_BYTES):
            tokens, kinds, rows = token_stream(batch.column("text"))
            improve(model, paces, tokens, kinds, known.paths[known_tokens(known, tokens, kinds)[1]], rows)
            seen += len(tokens)
        if seen:
            flat = np.concatenate([model.classes.ravel(), model.nodes.ravel()]).reshape(CHUNKS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([seen] * CHUNKS), pa.array([w.tobytes() for w in flat])], columns)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for chunk, n, weights in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault(chunk, [0, 0.0])
                total[0] += n
                total[1] = total[1] + np.frombuffer(weights, np.float32) * float(n)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array([*sums], pa.int32()), pa.array([n for n, _ in sums.values()]), pa.array([(w / n).astype(np.float32).tobytes() for n, w in sums.values()])], columns
            )

    kind = "chunk int, tokens long, weights binary"
    few = texts.coalesce(1 + vocabulary.total // TASK_TOKENS)
    parts = few.mapInArrow(learn, kind).repartition("chunk").mapInArrow(average, kind).orderBy("chunk").collect()
    if not parts:
        return start
    flat = np.concatenate([np.frombuffer(r.weights, np.float32) for r in parts])
    size = start.classes.size
    return start._replace(classes=flat[:size].reshape(start.classes.shape), nodes=flat[size:].reshape(start.nodes.shape))


def log_chances(model: Model, tokens: np.ndarray, kinds: np.ndarray, paths: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """log10 chance of the class and of all branches to the leaf of every token."""
    hashed, log = history(tokens, rows), np.empty(len(tokens))
    for a in range(0, len(tokens), BATCH):
        here = slice(a, a + BATCH)
        token, level = np.nonzero(paths[here] >= 0)
        nodes, branches = np.divmod(paths[here][token, level], BRANCHES)
        classes, _ = class_chances(model, hashed[:, here])
        chances, _ = branch_chances(model, hashed[:, here][:, token], nodes)
        branch = np.log10(chances[np.arange(len(token)), branches])
        log[here] = np.log10(classes[np.arange(len(classes)), kinds[here]]) + np.bincount(token, branch, len(classes))
    return log


def score_texts(docs: DataFrame, training: Column, text: str = "text", known: int = KNOWN) -> DataFrame:
    """Score every text by a model of those rows for which ``training`` holds.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens that the training texts
    have), ``train_tokens``, ``base_score`` (log10 chance by smoothed token counts
    alone) and ``score`` (by the model).  A null text is empty: its end is still a
    token.  Columns with these names are replaced; ``text`` itself is left out.
    Tasks hold the counts of at most ``known`` tokens; those of rarer ones are joined.
    """
    checkpoint_root(docs.sparkSession)
    names = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    kept = [c for c in docs.columns if c not in names]
    texts = docs.where(training).select(F.col(text).alias("text"))
    counts = count_tokens(texts).checkpoint()
    vocabulary = vocabulary_of(counts, known)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, fit_model(texts, vocabulary)))
    made = names | {"__rare": "array<bigint>"}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, model = shared.value
        for batch in slices(batches, text, size=SMALL_BYTES):
            tokens, kinds, rows = token_stream(batch.column(text))
            n, at = known_tokens(words_known, tokens, kinds)
            log = log_chances(model, tokens, kinds, words_known.paths[at], rows)
            # Within the other words of a class, chances follow the counts.
            log += np.where(at >= len(words_known.paths) - CLASSES, np.log10(n + 1) - np.log10(words_known.rest[kinds]), 0)
            base = np.log10(n + 1) - np.log10(words_known.total + words_known.distinct + 1)
            rare = n == 0
            total = lambda x: np.add.reduceat(x, rows[:-1])
            ends = np.concatenate([[0], np.cumsum(rare)])[rows].astype(np.int32)
            columns = [
                pa.array(np.diff(rows)), pa.array(total((~rare).astype(np.int64))), pa.array(np.full(len(rows) - 1, words_known.total, np.int64)),
                pa.array(total(base)), pa.array(total(log)), pa.ListArray.from_arrays(ends, pa.array(tokens[rare].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + columns, kept + [*made])

    scored = docs.select(*kept).mapInArrow(score, extended(docs, kept, made))
    if text in kept:
        scored = scored.drop(text)
    scored = scored.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    rare = (
        scored.select("__row", F.explode("__rare").alias("token")).join(counts.select("token", "n"), "token")
        .groupBy("__row").agg(F.count("*").alias("__more"), F.sum(F.log10(F.col("n") + 1)).alias("__gain"))
    )
    gain = F.coalesce("__gain", F.lit(0.0))
    return scored.join(rare, "__row", "left").select(
        *[c for c in kept if c != text], "n_tokens", (F.col("n_known") + F.coalesce("__more", F.lit(0))).alias("n_known"), "train_tokens",
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that has not seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(docs, ~F.col("held_out"))
