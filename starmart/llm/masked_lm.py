"""Document scores from a masked language model trained on the corpus itself.

A small network sees the words on both sides of a hidden one and predicts it. The
sum of the log-probabilities of all words, each hidden in turn, is the document's
pseudo-log-likelihood.

The words of all documents are counted. Those seen at least ``LEAST`` times, up to
``KNOWN`` of them, are the vocabulary: the network tells them apart, as context and as
the word to predict. A hash places each word in one of ``GROUPS`` groups, the leaves of a
tree with two levels. The network predicts the way there and then the word within its
group, each from the context. Words outside the vocabulary are one member of their group,
and their share of its count does the rest, so every word has a probability of its own.
The counts of up to ``COUNTED`` such words travel with the model; rarer ones meet theirs
in a join by 64-bit hash, which takes a third of the room of the words themselves.

Words are numbered once. Documents are then dealt by hash to training groups of about
``GROUP_WORDS`` words, in an order set by that hash, so the scores don't depend on how the
table is split. Each group learns on masked positions of all its documents, from common
starting weights, and the weights are averaged, in several levels, by the number of words
learned from. Each round masks other positions, and all rounds together every one. What
reaches the driver is one set of weights, whatever the size of the corpus.

Defined results: NULL and blank texts have no words, a log-likelihood of zero and
a NULL mean. Very long texts are scored in parts of fixed size. Only the named columns are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.llm.batches import as_bytes, byte_offsets, keyed_texts, slices
from starmart.session import new_work_dir

BRANCHES = 32
GROUPS = BRANCHES**2
AROUND = np.array([-2, -1, 1, 2])
WIDTH, HIDDEN = 16, 32
ROUNDS, SPAN, BATCH, STEP = 2, 1 << 16, 1024, 2048  # positions sorted by group at once, in one step of the tree, in one of the network
SCORED = 1 << 18  # positions sorted by group at once when weights stay as they are
RATE, WORD_RATE = 0.05, 0.2  # words within a group get fewer steps, so longer ones
GROUP_WORDS = 8_000_000
BLOCK = 1 << 16  # weights in one row when they are averaged
FAN_IN = 64  # sets of weights averaged by one task
COUNTED = 50_000
LEAST, KNOWN = 20, (1 << 16) - GROUPS - 1  # so that every number takes 16 bits


class Vocabulary:
    """A number for each known word, and one in each group for all its other words.

    The numbers of a group follow each other from ``starts`` on, that of the other words first.
    """

    def __init__(self, counts: dict[str, int], others: dict[int, int]):
        groups: list[list[bytes]] = [[] for _ in range(GROUPS)]
        for word in sorted(counts):
            groups[group_number(word.encode())].append(word.encode())
        self.starts = np.cumsum([0] + [len(g) + 1 for g in groups])
        self.numbers = {word: int(start) + k for start, group in zip(self.starts, groups) for k, word in enumerate(group, start=1)}
        self.size = int(self.starts[-1])  # also the number of the padding
        self.group_of = np.repeat(np.arange(GROUPS, dtype=np.int16), np.diff(self.starts))
        self.seen = np.full(self.size, 0.5)
        self.seen[self.starts[:-1]] += [others.get(k, 0) for k in range(GROUPS)]
        for word, n in counts.items():
            self.seen[self.numbers[word.encode()]] = n


class Numbers(dict):
    """A number for each counted word; any other word gets one that stands for its group, from ``len(self)`` on."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + group_number(word)


def group_number(word: bytes) -> int:
    return zlib.crc32(word) % GROUPS


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all texts."""
    words = texts.select(F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")).where("word != ''")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_shares(others: DataFrame) -> DataFrame:
    """The log of each word's share of its group, for words outside the vocabulary."""
    others = others.withColumn("group", F.crc32("word") % GROUPS)
    totals = others.groupBy("group").agg(F.sum("n").alias("total"))  # one row per group
    return others.join(F.broadcast(totals), "group").select("word", "n", F.log(F.col("n") / F.col("total")).alias("share"))


def most_counted(shares: DataFrame, limit: int) -> list[Row]:
    """All words above some count, chosen so that they are ``limit`` at most.

    An ordered limit would send that many rows from every task to the driver.
    """
    level = F.floor(8 * F.log2("n"))
    sizes = shares.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect()  # 512 levels at most
    lowest, words = None, 0
    for row in sorted(sizes, reverse=True):
        words += row["words"]
        if words > limit:
            break
        lowest = row["level"]
    return [] if lowest is None else shares.where(level >= lowest).collect()


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The words that the network tells apart, and the counts of all others."""
    known = {r["word"]: r["n"] for r in most_counted(counts.where(F.col("n") >= LEAST), KNOWN)}
    others = counts.where(F.col("n") < min(known.values())) if known else counts
    totals = others.groupBy((F.crc32("word") % GROUPS).alias("group")).agg(F.sum("n").alias("n")).collect()  # one row per group
    return Vocabulary(known, {r["group"]: r["n"] for r in totals}), others


def start_weights(known: Vocabulary, seed: int = 3) -> list[np.ndarray]:
    """Embeddings, hidden layer, and what chooses each branch, group and word; without context, each has its share of the corpus."""
    rng = np.random.default_rng(seed)
    groups = np.bincount(known.group_of, known.seen, GROUPS)
    shares = np.log(np.r_[groups.reshape(BRANCHES, BRANCHES).sum(axis=1), groups, known.seen] / known.seen.sum())
    shapes = (known.size + 1, WIDTH), (len(AROUND) * WIDTH, HIDDEN)
    drawn = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    return [*drawn, np.zeros(HIDDEN, np.float32), np.zeros((len(shares), HIDDEN), np.float32), shares.astype(np.float32)]


def _padded(batch: pa.RecordBatch, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The word numbers of all texts with padding around each, where the words stand, and how many each text has."""
    column = batch.column("ids")
    ends = byte_offsets(column)
    sizes = np.diff(ends) // 2
    at = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    tokens = np.full(len(at) + 2 * len(sizes) + 2, pad, np.int32)
    if len(at):
        tokens[at] = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(np.uint16)
    return tokens, at, sizes


def _hidden(tokens: np.ndarray, at: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Context words, their embeddings and the hidden layer."""
    context = tokens[at[:, None] + AROUND]
    x = weights[0].take(context, axis=0).reshape(len(at), -1)
    return context, x, np.tanh(x @ weights[1] + weights[2])


def _odds(h: np.ndarray, members: slice, weights: list[np.ndarray]) -> np.ndarray:
    """The odds of each member of one choice, within what single precision can hold."""
    scores = h @ weights[3][members].T
    scores += weights[4][members]
    np.minimum(scores, 60, out=scores)
    np.maximum(scores, -60, out=scores)
    return np.exp(scores, out=scores)


def _sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each row; for short rows a product is faster than ``sum``."""
    return rows @ np.ones(rows.shape[1], rows.dtype)


def _choices(words: np.ndarray, known: Vocabulary) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The choices of a group within its branch and of a word within its group, for words sorted by group.

    Gives rows that face the same choice, its members, and the member that each row takes.
    """
    group = known.group_of[words].astype(np.int64)
    firsts = BRANCHES + BRANCHES * np.arange(BRANCHES + 1), BRANCHES + GROUPS + known.starts
    for choice, taken, first in zip((group // BRANCHES, group), (group % BRANCHES, words - known.starts[group]), firsts):
        ends = np.flatnonzero(np.r_[True, choice[1:] != choice[:-1], True]).tolist()
        for start, end in zip(ends, ends[1:]):
            members = slice(int(first[choice[start]]), int(first[choice[start] + 1]))
            steps = -(-(end - start) // BATCH) if members.stop - members.start > 1 else 0
            for k in range(steps):
                rows = slice(start + k, end, steps)
                yield rows, members, taken[rows]


def _by_group(tokens: np.ndarray, span: np.ndarray, weights: list[np.ndarray], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The order of positions by their word's group, and the hidden layer in that order."""
    order = np.argsort(known.group_of[tokens[span]], kind="stable")
    h = np.empty((len(span), HIDDEN), np.float32)
    for start in range(0, len(span), BATCH):
        h[start : start + BATCH] = _hidden(tokens, span[order[start : start + BATCH]], weights)[2]
    return order, h


def log_probabilities(tokens: np.ndarray, at: np.ndarray, weights: list[np.ndarray], known: Vocabulary) -> np.ndarray:
    """The log-probability of the word at each place, given the words around it."""
    logs, every, top = np.empty(len(at)), np.arange(BATCH), slice(0, BRANCHES)
    for start in range(0, len(at), SCORED):
        span = at[start : start + SCORED]
        order, h = _by_group(tokens, span, weights, known)
        words, found = tokens[span[order]], np.ones(len(span))
        branch = known.group_of[words] // BRANCHES
        parts = (slice(k, min(k + BATCH, len(span))) for k in range(0, len(span), BATCH))
        for choices in ((part, top, branch[part]) for part in parts), _choices(words, known):
            for rows, members, taken in choices:
                odds = _odds(h[rows], members, weights)
                found[rows] *= odds[every[: len(odds)], taken] / _sums(odds)
        logs[start + order] = np.log(found)
    return logs


def learn(tokens: np.ndarray, at: np.ndarray, weights: list[np.ndarray], squares: list[np.ndarray], known: Vocabulary) -> None:
    """One pass of adaptive gradient steps over the masked positions, in place.

    Embeddings and hidden layer learn from all choices on the way to a word.
    """
    every = np.arange(max(BATCH, STEP))

    def step(k: int, where: slice | np.ndarray, g: np.ndarray, rate: float = RATE) -> None:
        seen = squares[k][where]
        seen += g * g
        squares[k][where] = seen
        g /= np.sqrt(seen)
        g *= rate
        weights[k][where] -= g

    def choose(h: np.ndarray, members: slice, taken: np.ndarray) -> np.ndarray:
        """Learn one choice; returns what it asks of the hidden layer."""
        slope = _odds(h, members, weights)
        slope /= slope.sum(axis=1, keepdims=True)
        slope[every[: len(slope)], taken] -= 1
        back = slope @ weights[3][members]
        slope /= len(slope)
        step(3, members, slope.T @ h, WORD_RATE)
        step(4, members, slope.sum(axis=0), WORD_RATE)
        return back

    for start in range(0, len(at), SPAN):
        span = at[start : start + SPAN]
        order, h = _by_group(tokens, span, weights, known)
        asked = np.zeros_like(h)
        for rows, members, taken in _choices(tokens[span[order]], known):
            asked[rows] += choose(h[rows], members, taken)
        wanted = np.empty_like(asked)
        wanted[order] = asked
        branch = known.group_of[tokens[span]] // BRANCHES
        for first in range(0, len(span), STEP):
            part = slice(first, first + STEP)
            context, x, h = _hidden(tokens, span[part], weights)
            back = (wanted[part] + choose(h, slice(0, BRANCHES), branch[part])) * (1 - h * h) / len(h)
            order = np.argsort(context, axis=None)
            near = context.ravel()[order]
            firsts = np.flatnonzero(np.r_[True, near[1:] != near[:-1]])
            inputs = np.add.reduceat((back @ weights[1].T).reshape(-1, WIDTH)[order], firsts, axis=0)
            step(0, near[firsts], inputs)
            step(1, slice(None), x.T @ back)
            step(2, slice(None), back.sum(axis=0))


def masked(at: np.ndarray, turn: int) -> np.ndarray:
    """The positions to learn from in one round; over all rounds, each position once."""
    return at[turn::ROUNDS]


def _average(sets: pa.Table) -> pa.Table:
    """The mean of up to ``FAN_IN`` rows of weights, by the words that each was learned from."""
    rows = sets.sort_by("part").to_pylist()
    seen = sum(r["seen"] for r in rows)
    mean = sum(r["seen"] / seen * np.frombuffer(r["weights"], np.float32).astype(np.float64) for r in rows)
    row = {"part": rows[0]["part"] // FAN_IN, "block": rows[0]["block"], "weights": mean.astype(np.float32).tobytes(), "seen": seen}
    return pa.Table.from_pylist([row], sets.select(list(row)).schema)


def train(numbered: DataFrame, known: Vocabulary, weights: list[np.ndarray], turn: int) -> list[np.ndarray]:
    """One round: every partition learns on its own documents, then the weights are averaged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = [w.copy() for w in weights], 0
        squares = [np.full_like(w, 1e-4) for w in own]
        for batch in slices(batches, "ids"):
            tokens, at, _ = _padded(batch, known.size)
            hidden = masked(at, turn)
            learn(tokens, hidden, own, squares, known)
            seen += len(hidden)
        if seen:
            flat, part = np.concatenate([w.ravel() for w in own]), TaskContext.get().partitionId()
            for block, first in enumerate(range(0, len(flat), BLOCK)):
                row = {"part": part, "block": block, "weights": flat[first : first + BLOCK].tobytes(), "seen": float(seen)}
                yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("block", pa.int32()), ("weights", pa.binary()), ("seen", pa.float64())]))

    schema = "part int, block int, weights binary, seen double"
    rows, parts = numbered.select("ids").mapInArrow(run, schema), numbered.rdd.getNumPartitions()
    while parts > 1:
        rows = rows.groupBy(F.expr(f"part div {FAN_IN}"), "block").applyInArrow(_average, schema)
        parts = -(-parts // FAN_IN)
    blocks = sorted(rows.select("block", "weights").collect())  # one set of weights
    if not blocks:
        return weights
    flat = np.frombuffer(b"".join(bytes(r["weights"]) for r in blocks), np.float32)
    ends = np.cumsum([w.size for w in weights])[:-1]
    return [part.reshape(w.shape) for part, w in zip(np.split(flat, ends), weights)]


def number_words(texts: DataFrame, known: Vocabulary, shares: DataFrame, groups: int) -> DataFrame:
    """The word numbers of every text as 16-bit integers, dealt to training groups and stored.

    ``share`` sums the log-shares of words outside the vocabulary, but for those whose hashes are in ``rare``.
    """
    carried = [(r["word"].encode(), r["share"]) for r in most_counted(shares, COUNTED)]
    counted = [*known.numbers, *(word for word, _ in carried)]
    share_of = np.array([0.0] * len(known.numbers) + [share for _, share in carried] + [0.0] * GROUPS)
    number_of = np.array([*known.numbers.values(), *(known.starts[group_number(word)] for word, _ in carried), *known.starts[:-1]], np.uint16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbers({word: k for k, word in enumerate(counted)})
        for batch in slices(batches):
            texts = [body.split() for body in as_bytes(batch.column("text"))]
            ends = np.cumsum([0, *map(len, texts)])
            words = [word for text in texts for word in text]
            found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
            ids, sums = number_of[found], np.diff(np.r_[0.0, np.cumsum(share_of[found])][ends])
            rare = np.flatnonzero(found >= len(counted))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()), pa.array([words[k] for k in rare], pa.binary()).cast(pa.string()))
            packed = pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), packed, pa.array(sums), lists], ["doc_id", "ids", "share", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(run, f"doc_id {kind}, ids binary, share double, rare array<string>")
    rows = rows.withColumn("rare", F.transform("rare", lambda word: F.xxhash64(word))).withColumn("deal", F.xxhash64("doc_id", "ids"))
    return rows.repartition(groups, "deal").sortWithinPartitions("deal").drop("deal").checkpoint()


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``mean_log_probability`` of every row, by a model trained on all rows."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "words")
    texts = keyed_texts(docs, doc_id, text).withColumn("text", F.lower("text"))
    word_counts(texts).write.parquet(f"{folder}/counts")  # smaller than a checkpoint
    counts = spark.read.parquet(f"{folder}/counts")
    known, others = vocabulary(counts)
    shares = word_shares(others)
    groups = max(1, -(-(counts.agg(F.sum("n")).first()[0] or 0) // GROUP_WORDS))
    numbered = number_words(texts, known, shares, groups)
    dealt = numbered.coalesce(groups)  # never more sets of weights than groups, whatever partitions the session made
    weights = start_weights(known)
    for turn in range(ROUNDS):
        weights = train(dealt, known, weights, turn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            tokens, at, sizes = _padded(batch, known.size)
            sums = np.diff(np.r_[0.0, np.cumsum(log_probabilities(tokens, at, weights, known))][np.r_[0, np.cumsum(sizes)]])
            total = pa.array(sums + batch.column("share").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), total], ["row", "doc_id", "n_words", "sum"])

    numbered = numbered.withColumn("row", F.monotonically_increasing_id())  # repeatable over a checkpoint
    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = numbered.select("row", "doc_id", "ids", "share").mapInArrow(run, f"row long, doc_id {kind}, n_words long, sum double")
    hashed = shares.groupBy(F.xxhash64("word").alias("word")).agg(F.max("share").alias("share"))  # one row, should two words ever share a hash
    rare = numbered.select("row", F.explode("rare").alias("word")).join(hashed, "word").groupBy("row").agg(F.sum("share").alias("more"))
    total = F.col("sum") + F.coalesce("more", F.lit(0.0))
    rows = scored.join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
    return rows.withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
