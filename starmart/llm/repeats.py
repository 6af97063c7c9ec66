"""Exact removal of long repeated byte strings by sorting suffixes bucket by bucket.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or further left in the same document. So only
the first ``length`` bytes of each suffix decide, and equal ones must meet.

Sorting every suffix would multiply the data. Instead a cover sample is taken:
for each window of ``length`` bytes, the position of its smallest hashed gram.
The sample depends on content alone, so two equal strings hold a cover position
at the same distance from their start, as a difference cover guarantees for two
positions. Sample suffixes are sorted first, one bucket of equal grams at a time.
A cover position stands for all suffixes that chose it; where the whole stretch
these span equals an earlier one, all their ties are resolved by that rank. Only
at the edges of repeats are single suffixes sorted, in buckets by content.

Sorting is done by Spark, which spills; the tasks stream over sorted rows and
hold one row of state per bucket, however large it is.

Defined results: a NULL text is empty; texts shorter than ``length`` lose nothing.
Rows that repeat both id and text are one document. Rows without an id come first.
Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import as_bytes, slices
from starmart.session import work_root

SEGMENT = 1 << 20
BUCKET_BYTES = 32 << 20
_BASE = 0x9E3779B97F4A7C15
_ODD = 0xD6E8FEB86659FD93
_TABLE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# A place holds, from the top, a check value of the text (15 bits), the first suffix (32 bits),
# and how far the cover position and the last suffix lie behind it (8 bits each).
_TEXT, _FIRST, _COVER = 48, 16, 8


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_ODD)
    return values ^ (values >> np.uint64(29))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes, built by doubling."""
    part, width, out, done = _TABLE[data], 1, None, 0
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                n = len(part) - done
                out = out[:n] + part[done : done + n] * np.uint64(pow(_BASE, done, 1 << 64))
            done += width
        if done == size:
            return _mix(out[: len(data) - size + 1])
        part = part[:-width] + part[width:] * np.uint64(pow(_BASE, width, 1 << 64))
        width *= 2


def leftmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """For each window, the position of its smallest value, the leftmost of equals."""
    best, at, width = values, np.arange(len(values), dtype=np.int32), 1
    while width < window:
        step = min(width, window - width)
        right = best[step:] < best[: len(best) - step]
        at = np.where(right, at[step:], at[: len(at) - step])
        best = np.minimum(best[step:], best[: len(best) - step])
        width += step
    return at


def cover(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cover positions of one text: gram hash, hash of the spanned stretch, and the place."""
    gram = length // 3
    grams = window_hashes(data, gram)
    chosen = leftmost_minima(grams, length - gram + 1)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    at = chosen[first]
    # The first and the last window overlap, so together they name the whole stretch.
    whole = window_hashes(data, length)
    span = last - first
    stretch = whole[first] + whole[last] * np.uint64(_ODD)
    stretch = _mix(stretch + ((at - first) * 256 + span).astype(np.uint64))
    return grams[at], stretch, (first.astype(np.int64) << _FIRST) | ((at - first) << _COVER) | span


def _cover_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, found = [], []
            checks = batch.column("check").to_numpy()
            for row, body in enumerate(as_bytes(batch.column("text"))):
                data = np.frombuffer(body, np.uint8)
                for begin in range(0, len(data) - length + 1, SEGMENT):
                    grams, stretches, places = cover(data[begin : begin + SEGMENT + length - 1], length)
                    found.append((grams, stretches, places + ((int(checks[row]) << _TEXT) | (begin << _FIRST))))
                    owner.append(np.full(len(grams), row))
            if found:
                grams, stretches, places = map(np.concatenate, zip(*found))
                ids = batch.column("doc_id").take(pa.array(np.concatenate(owner)))
                columns = [pa.array(grams.view(np.int64)), pa.array(stretches.view(np.int64)), ids, pa.array(places)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "stretch", "doc_id", "place"])

    return run


def _numbered(column: pa.ChunkedArray) -> np.ndarray:
    """A number for each distinct value, NULL included."""
    values = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _rank_cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by gram, stretch, document and place: mark repeated stretches (``gram`` NULL),
    and the first of each stretch wherever a gram has several."""
    held = None  # the rows that the next batch is compared with: first of the gram, first of the stretch, last
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held[0], pa.Table.from_batches([batch])])
        told = np.zeros(table.num_rows, bool)
        old = 0 if held is None else held[0].num_rows
        if old:
            told[:old] = held[1]
        gram, stretch, place = (table.column(c).to_numpy() for c in ("gram", "stretch", "place"))
        doc = _numbered(table.column("doc_id"))
        changed = lambda x: np.r_[True, x[1:] != x[:-1]]
        new_gram = changed(gram)
        new_stretch = new_gram | changed(stretch)
        new_place = new_stretch | changed(doc) | changed(place)
        firsts = np.flatnonzero(new_stretch)
        runs = np.cumsum(new_place)
        repeated = runs > runs[firsts][np.cumsum(new_stretch) - 1]  # not the first place of its stretch
        several = ~new_gram[firsts] | np.r_[~new_gram[firsts[1:]], False]
        tell = firsts[several & ~told[firsts]]
        told[tell] = True
        repeated[:old] = False
        out = np.r_[np.flatnonzero(repeated), tell]
        if len(out):
            marks = pa.array(gram[out], mask=np.r_[np.ones(int(repeated.sum()), bool), np.zeros(len(tell), bool)])
            picked = table.take(pa.array(out)).combine_chunks()
            yield pa.RecordBatch.from_arrays([marks, *(picked.column(c).combine_chunks() for c in ("doc_id", "place"))], ["gram", "doc_id", "place"])
        keep = sorted({int(np.flatnonzero(new_gram)[-1]), int(firsts[-1]), table.num_rows - 1})
        held = (table.take(pa.array(keep)), told[keep])


def _stretch_texts(length: int):
    """The bytes of the stretches asked for in each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, grams, places, texts = [], [], [], []
            for row, (body, asked) in enumerate(zip(as_bytes(batch.column("text")), batch.column("asked").to_pylist())):
                for one in asked:
                    first = (one["place"] >> _FIRST) & 0xFFFFFFFF
                    owner.append(row)
                    grams.append(one["gram"])
                    places.append(one["place"])
                    texts.append(body[first : first + (one["place"] & 0xFF) + length])
            columns = [pa.array(grams, pa.int64()), batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(places, pa.int64()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_id", "place", "bytes"])

    return run


def _sort_suffixes(length: int):
    """Over stretches sorted by gram, document and place: sort their suffixes, a bounded bucket of whole grams at a time.

    Yields repeated suffixes (``suffix`` NULL). A gram too large for one bucket is
    sorted in parts, and the first of each suffix in a part is passed on by hash.
    """

    def bucket(table: pa.Table, partial: bool) -> Iterator[pa.RecordBatch]:
        ids, places = _numbered(table.column("doc_id")), table.column("place").to_numpy()
        table = table.filter(pa.array(np.r_[True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])]))  # repeated rows
        texts, places = table.column("bytes").to_pylist(), table.column("place").to_numpy()
        spans = (places & 0xFF) + 1
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = np.cumsum(np.r_[0, spans + length - 1])[:-1]
        owner = np.repeat(np.arange(len(spans)), spans)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(np.r_[0, spans])[:-1], spans)
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[begins[owner] + step]
        keys = np.ascontiguousarray(suffixes).view(f"V{length}").ravel()
        order = np.argsort(keys, kind="stable")
        again = np.zeros(len(keys), bool)
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        if partial:
            kept = np.flatnonzero(~again)
            hashes = _mix(window_hashes(data, length)[(begins[owner] + step)[kept]]).view(np.int64)
            yield suffix_rows(table, places, owner[kept], step[kept], pa.array(hashes))
        found = np.flatnonzero(again)
        if len(found):
            yield suffix_rows(table, places, owner[found], step[found], pa.nulls(len(found), pa.int64()))

    def suffix_rows(table, places, owner, step, hashes) -> pa.RecordBatch:
        at = (places[owner] >> _COVER >> _COVER << _FIRST) + (step.astype(np.int64) << _FIRST)
        ids = table.column("doc_id").take(pa.array(owner)).combine_chunks()
        return pa.RecordBatch.from_arrays([hashes, ids, pa.array(at)], ["suffix", "doc_id", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, split = None, None  # split: a gram of which a part has been sorted
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held is not None and held.num_rows * length * 32 > BUCKET_BYTES:
                size = max(1, BUCKET_BYTES // (length * 32))
                gram = held.column("gram").to_numpy()
                edge = int(np.searchsorted(gram, gram[min(size, len(gram) - 1)]))
                if split == gram[0] or not edge:
                    end = int(np.searchsorted(gram, gram[0], side="right"))
                    if end == len(gram) and end < 2 * size and split != gram[0]:
                        break  # the gram may yet end within a bucket
                    take, split = min(end, size), gram[0]
                    yield from bucket(held.slice(0, take), True)
                else:
                    take = edge
                    yield from bucket(held.slice(0, take), False)
                held = held.slice(take) if take < held.num_rows else None
        if held is not None and held.num_rows:
            gram = held.column("gram").to_numpy()
            end = int(np.searchsorted(gram, split, side="right")) if split == gram[0] else 0
            if end:
                yield from bucket(held.slice(0, end), True)
            if end < held.num_rows:
                yield from bucket(held.slice(end), False)

    return run


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``place`` of suffixes whose first ``length`` bytes also start earlier."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    cover_rows = texts.mapInArrow(_cover_rows(length), f"gram long, stretch long, doc_id {kind}, place long")
    ranked = (
        cover_rows.repartition("gram")
        .sortWithinPartitions("gram", "stretch", "doc_id", "place")
        .mapInArrow(_rank_cover, f"gram long, doc_id {kind}, place long")
        .checkpoint()
    )
    asked = ranked.where("gram IS NOT NULL").groupBy("doc_id", F.shiftright("place", _TEXT).alias("check"))
    asked = asked.agg(F.collect_set(F.struct("gram", "place")).alias("asked"))  # bounded by the document's length
    same = texts["doc_id"].eqNullSafe(asked["doc_id"]) & (texts["check"] == asked["check"])
    sorted_rows = (
        texts.join(asked, same)
        .select(texts["doc_id"], "text", "asked")
        .mapInArrow(_stretch_texts(length), f"gram long, doc_id {kind}, place long, bytes binary")
        .repartition("gram")
        .sortWithinPartitions("gram", "doc_id", "place")
        .mapInArrow(_sort_suffixes(length), f"suffix long, doc_id {kind}, place long")
        .checkpoint()
    )
    found = ranked.where("gram IS NULL").select("doc_id", "place").union(sorted_rows.where("suffix IS NULL").select("doc_id", "place"))
    parts = sorted_rows.where("suffix IS NOT NULL")
    if parts.isEmpty():
        return found
    earliest = parts.groupBy("suffix").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    later = parts.join(earliest, "suffix").where(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    return found.union(later.select("doc_id", "place"))


def _whole_characters(body: bytes, gone: np.ndarray) -> np.ndarray:
    """Extend the removed bytes to all bytes of the characters they belong to."""
    starts = (np.frombuffer(body, np.uint8) & 0xC0) != 0x80
    return np.maximum.reduceat(gone, np.flatnonzero(starts))[np.cumsum(starts) - 1]


def _cut(length: int, characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, spans = [], []
            places = batch.column("places")
            values, ends = places.values.to_numpy(), places.offsets.to_numpy()
            for body, a, b in zip(as_bytes(batch.column("text")), ends, ends[1:]):
                if a == b:
                    kept.append(body)
                    spans.append([])
                    continue
                first = (values[a:b] >> _FIRST) & 0xFFFFFFFF
                edge = np.zeros(len(body) + 1, np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + (values[a:b] & 0xFF) + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                if characters:
                    gone = _whole_characters(body, gone)
                turns = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                spans.append([{"start": int(x), "end": int(y)} for x, y in zip(turns[::2], turns[1::2])])
                kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(spans, kind), pa.array(kept, pa.binary())], ["doc", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text", characters: bool = False) -> DataFrame:
    """Each row's other columns as a struct ``doc``, the ``removed`` byte spans (start, end) of its text and the ``kept`` bytes.

    ``length`` is 8 to 255 bytes. With ``characters``, a character that loses a
    byte goes as a whole, so that the kept bytes are text again.
    """
    if not 8 <= length <= 255:
        raise ValueError("the length must be 8 to 255 bytes")
    work_root(docs.sparkSession)
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    texts = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"),
        body.alias("text"),
        F.crc32(body).bitwiseAND(F.lit(0x7FFF)).alias("check"),  # tells apart rows that share an id
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"),
    )
    spans = _repeated_spans(texts.select("doc_id", "text", "check"), length)
    spans = spans.groupBy("doc_id", F.shiftright("place", _TEXT).alias("check"))
    spans = spans.agg(F.collect_list("place").alias("places"))  # bounded by the document's length
    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["check"] == spans["check"])
    none = F.array().cast("array<bigint>")
    rows = texts.join(spans, same, "left").select("doc", "text", F.coalesce("places", none).alias("places"))
    kind = texts.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_cut(length, characters), f"doc {kind}, removed array<struct<start: bigint, end: bigint>>, kept binary")


def drop_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with their own columns, without repeated strings."""
    rows = remove_repeats(docs, length, doc_id, text, characters=True)
    return rows.select(*[F.col("kept").cast("string").alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
