"""Packing of token sequences into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. Pieces are dealt
into groups of bounded size. Each group is packed best fit first, longest piece
first, and then improved by local search: pieces move, or are exchanged one for
one or two for one, from the emptiest sequence into other underfull ones. Every
step raises the sum of squared fills, and a sequence that runs empty is dropped.
The search stops once the free room is less than one sequence, as no fewer
sequences can then hold the group.

What stays clearly underfull goes into another round with the leftovers of all
other groups, so few sequences are wasted at any size.

Defined results: a NULL or empty text is one piece holding the end token alone.
Repeated rows are packed as separate documents. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import as_bytes, keyed_texts, slices
from starmart.llm.bpe_automaton import share, task_encoder
from starmart.session import work_root

GROUP_PIECES = 20_000
ROUNDS = 4
_PIECE = "piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_token: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text, append the end token and cut what is longer than ``capacity``.

    Returns ``doc_id``, the piece's number, its start in the document's ids, its
    length, and the CRC-32 of its ids as little-endian 32-bit integers.
    """
    rows = keyed_texts(docs, doc_id, text)
    name, compiled = share(docs.sparkSession, tokenizer)
    end, width = end_token.to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = task_encoder(name, compiled).piece
        for batch in slices(batches):
            out, owner = [], []
            for row, body in enumerate(as_bytes(batch.column("text"))):
                ids = b"".join(map(ids_of.__getitem__, body.split())) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    owner.append(row)
                    out.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *columns], names)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECE}")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the fullest bin with room; returns piece numbers by bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(piece)
        left = room - size
        by_room[left].append(chosen)
        rooms |= 1 << left
    return bins


def _exchange(source: list[int], target: list[int], room: int, lengths: list[int]):
    """The move or exchange that fills ``target`` most: pieces to bring in, pieces to send back, tokens gained."""
    best = (0, (), ())
    ins = [(lengths[a], (a,)) for a in source]
    outs = [(0, ())] + [(lengths[b], (b,)) for b in target]
    pairs = [(lengths[a] + lengths[b], (a, b)) for k, a in enumerate(source) for b in source[k + 1 :]]
    back = [(lengths[a] + lengths[b], (a, b)) for k, a in enumerate(target) for b in target[k + 1 :]]
    for incoming, outgoing in ((ins, outs), (pairs, outs[1:]), (ins, back)):
        for more, bring in incoming:
            for less, send in outgoing:
                if best[0] < more - less <= room:
                    best = (more - less, bring, send)
    return best


def improve(bins: list[list[int]], lengths: list[int], capacity: int, patience: int = 8) -> list[list[int]]:
    """Empty the least filled bins into other underfull ones by moves and exchanges.

    Stops when the free room is below one bin, or when the ``patience`` emptiest
    bins in turn allow no exchange.
    """
    fill = [sum(lengths[p] for p in b) for b in bins]
    free = capacity * len(bins) - sum(fill)
    under = sorted((k for k in range(len(bins)) if fill[k] < capacity), key=fill.__getitem__)
    stuck = 0
    while free >= capacity and stuck < min(patience, len(under) - 1):
        source = under[stuck]
        before = fill[source]
        for target in reversed(under):
            # Filling a bin from one that is at least as full would lower the sum of squares.
            if target == source or fill[target] == capacity or fill[target] < fill[source]:
                continue
            gain, bring, send = _exchange(bins[source], bins[target], capacity - fill[target], lengths)
            if gain:
                bins[target] = [p for p in bins[target] if p not in send] + list(bring)
                bins[source] = [p for p in bins[source] if p not in bring] + list(send)
                fill[target] += gain
                fill[source] -= gain
                if not bins[source]:
                    free -= capacity
                    break
        stuck = 0 if fill[source] < before else stuck + 1
        under = sorted((k for k in under if bins[k] and fill[k] < capacity), key=fill.__getitem__)
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``."""
    work_root(pieces.sparkSession)
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    waiting, done = pieces.checkpoint(), None
    for turn in range(ROUNDS):
        groups = max(1, -(-waiting.count() // group_pieces))
        last = groups == 1 or turn == ROUNDS - 1

        # Dealing by row number spreads repeated rows; the rows come from a checkpoint, so it is repeatable.
        dealt = waiting.withColumn("_group", F.pmod(F.monotonically_increasing_id() + F.shiftright(F.monotonically_increasing_id(), 33), F.lit(groups)))
        packed = dealt.groupBy("_group").applyInPandas(_packer(capacity, turn, last), f"{schema}, sequence_id long, offset long, _open boolean")
        if last:
            return _with(done, packed.drop("_open"))
        packed = packed.checkpoint()
        done = _with(done, packed.where("NOT _open").drop("_open"))
        waiting = packed.where("_open").select(*columns).checkpoint()
    return done


def _packer(capacity: int, turn: int, last: bool):
    """Packs one group; unless this is the last turn, bins under 98% full are marked as open."""

    def run(key, group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].tolist()
        order, ids, offsets, is_open = [], [], [], []
        for k, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            under = not last and 50 * sum(lengths[p] for p in members) < 49 * capacity
            at = 0
            for p in members:
                order.append(p)
                ids.append((turn << 58) | (int(key[0]) << 24) | k)
                offsets.append(at)
                is_open.append(under)
                at += lengths[p]
        return group.iloc[order].drop(columns="_group").assign(sequence_id=ids, offset=offsets, _open=is_open)

    return run


def _with(done: DataFrame | None, more: DataFrame) -> DataFrame:
    return more if done is None else done.unionByName(more)
