"""Near-duplicate documents by SimHash, with candidates found by the pigeonring rule.

A fingerprint of 64 bits summarises the word shingles of a text. Its bits are cut
into one segment more than the largest allowed distance ``k``. Arranged in a ring,
the differences of two fingerprints within ``k`` bits must have some starting
segment from which every run of ``l`` segments differs in at most ``l - 1`` bits
(the share ``l * k / (k + 1)`` of the budget, rounded down). So the first segment
is equal and the second differs in one bit at most: that pair of segments is the
key on which fingerprints meet. Longer runs are tested one segment at a time; the
run over the whole ring is the full Hamming distance.

Documents with equal fingerprints are one node, and a bucket emits a spanning
forest of its links rather than its pairs. A bucket beyond ``BUCKET`` members is
cut into blocks that are compared pair by pair in separate tasks.

Defined results: a NULL text is empty; texts without words have fingerprint zero
and are linked like any other. Rows without an id are fingerprinted; a group of
such rows alone has a NULL component. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import as_bytes, keyed_texts, slices
from starmart.llm.components import connected_components
from starmart.session import work_root

BUCKET = 4096
SEED = 42


def simhash(words: list[bytes], shingle: int) -> int:
    """The fingerprint of a word sequence: a bit is set if most shingle hashes have it set."""
    if not words:
        return 0
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    text, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0] + [end + 1 for end in ends]
    hashes = [digest(text[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(text, SEED)]
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[first : first + (1 << 16)], np.uint64)
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    rows = keyed_texts(docs, doc_id, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [simhash(body.lower().split(), shingle) for body in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each of the ``distance + 1`` segments."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(column: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(column, first).bitwiseAND(F.lit((1 << width) - 1))


def ring_keys(prints: DataFrame, distance: int) -> DataFrame:
    """The bucket keys under which each fingerprint meets all others within ``distance``.

    The second segment may differ in one bit, which changes its parity: odd ones
    also visit every neighbour (``visits``), even ones wait at their own key.
    """
    segments, fp, keys = _segments(distance), F.col("fingerprint"), []
    for start, (first, width) in enumerate(segments):
        after, more = segments[(start + 1) % len(segments)]
        head, tail = _bits(fp, first, width), _bits(fp, after, more)

        def at(second: Column, visits: bool, start=start, head=head) -> Column:
            key = F.xxhash64(F.lit(start), head, second)
            return F.struct(F.lit(start).alias("start"), key.alias("key"), F.lit(visits).alias("visits"))

        visited = [at(tail.bitwiseXOR(F.lit(1 << bit)), True) for bit in range(more)]
        odd = F.bit_count(tail) % 2 == 1
        keys.append(F.when(odd, F.array(at(tail, False), *visited)).otherwise(F.array(at(tail, False))))
    return prints.select("fingerprint", F.explode(F.concat(*keys)).alias("at")).select("at.*", "fingerprint")


def forest(members: np.ndarray, start: int, distance: int) -> list[tuple[int, int]]:
    """Links that join all members reachable from each other through pairs passing the ring test from ``start``."""
    segments = _segments(distance)
    ring = [segments[(start + k) % len(segments)] for k in range(len(segments))]
    masks = np.array([((1 << width) - 1) << first for first, width in ring], np.uint64)
    runs = np.bitwise_or.accumulate(masks)
    left, links = members.view(np.uint64), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.arange(len(left))
            for allowed, run in enumerate(runs):
                near = near[np.bitwise_count((left[near] ^ node) & run) <= allowed]
            if len(near):
                found = left[near]
                links += [(int(node.astype(np.int64)), int(x)) for x in found.astype(np.int64)]
                queue += list(found)
                left = np.delete(left, near)
    return links


def _link_buckets(distance: int):
    """Links within the buckets of sorted rows; members of a bucket beyond ``BUCKET`` are passed on with its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        passing = None  # the key of a large bucket whose members are passed on as they come
        for batch in batches:
            rows = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fingerprint", "start", "visits"))
            if passing is not None:
                more = int(np.searchsorted(rows[0], passing, side="right"))
                yield _passed_on(*(c[:more] for c in rows[:3]))
                rows = tuple(c[more:] for c in rows)
                if not len(rows[0]):
                    continue
                passing = None
            held.append(rows)
            rows = tuple(map(np.concatenate, zip(*held)))
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            yield from _whole_buckets(tuple(c[:last] for c in rows), distance)
            held = [tuple(c[last:] for c in rows)]
            if len(held[0][0]) > BUCKET:
                passing = held[0][0][0]
                yield _passed_on(*held[0][:3])
                held = []
        if held:
            yield from _whole_buckets(held[0], distance)

    return run


def _passed_on(key, fingerprint, start) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"a": fingerprint, "b": key, "start": pa.array(start, pa.int32())})


def _linked(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links)
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "start": pa.nulls(len(a), pa.int32())})


def _whole_buckets(rows: tuple[np.ndarray, ...], distance: int) -> Iterator[pa.RecordBatch]:
    key, fingerprint, start, visits = rows
    if not len(key):
        return
    firsts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[firsts, len(key)])
    waiting = np.add.reduceat((~visits.astype(bool)).astype(np.int64), firsts)
    links: list[tuple[int, int]] = []
    for group in np.flatnonzero((sizes > 1) & (waiting > 0)):
        a, n = firsts[group], sizes[group]
        if n > BUCKET:
            yield _passed_on(key[a : a + n], fingerprint[a : a + n], start[a : a + n])
        else:
            links += forest(fingerprint[a : a + n], int(start[a]), distance)
    if links:
        yield _linked(links)


def _large_buckets(members: DataFrame, distance: int) -> DataFrame:
    """Links within large buckets, each compared as pairs of blocks of about ``BUCKET`` members."""
    sizes = members.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / BUCKET).cast("int").alias("blocks"))
    dealt = members.join(sizes, "b").withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "a", "b", "start", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        links = forest(group["a"].to_numpy(np.int64, copy=True), int(group["start"].iloc[0]), distance)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return pairs.groupBy("b", "low", "high").applyInPandas(run, "a long, b long")


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``distance`` bits of each other."""
    if not 1 <= distance <= 31:
        raise ValueError("the distance must be 1 to 31 bits")
    keyed = ring_keys(prints.select("fingerprint"), distance).repartition("key").sortWithinPartitions("key")
    found = keyed.select("key", "fingerprint", "start", "visits").mapInArrow(_link_buckets(distance), "a long, b long, start int").checkpoint()
    near = found.where("start IS NULL").select("a", "b")
    large = found.where("start IS NOT NULL")
    return near if large.isEmpty() else near.union(_large_buckets(large, distance))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among all documents reachable over links."""
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, doc_id, text).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(nodes, distance)).toDF("fingerprint", "root")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id. Rows without an id are kept.

    Different texts under one id are documents of their own.
    """
    own = F.struct(F.col(f"`{doc_id}`").alias("id"), F.xxhash64(F.col(f"`{text}`").cast("string")).alias("check"))
    keyed = docs.withColumn("_key", F.when(F.col(f"`{doc_id}`").isNotNull(), own))
    groups = near_duplicates(keyed, shingle, distance, "_key", text)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    named = keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"])
    return named.unionByName(keyed.where("_key IS NULL")).drop("_key")
