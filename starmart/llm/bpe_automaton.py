"""Byte-pair encoding by a deterministic automaton over tokens.

The merge list is compiled into an automaton that accepts exactly the correct
tokenizations. It starts as one state that reads every base symbol. Each merge
``u v -> w`` is applied as a gadget: the state reached by ``u`` loses its
``v`` arc, and a new ``w`` arc leads where ``v`` led from every state that could
read ``u``. All arcs with one label lead to one state, so the whole automaton is
a target per label and a bit table of which state may read which label.

A pre-split word is encoded by its first token and the encoding of the rest, which
is remembered, as many words end alike: the first token is the one whose state may
read the rest's own first token. Very long words follow arcs from left to right.
Decoding emits the labels of the arcs taken.

Texts are cut at ASCII white space, which no token spans, and the encoding of
every distinct piece is remembered in the task's process up to a fixed number of
bytes, so memory stays bounded on any corpus, very long pieces included.

Defined results: NULL and blank texts have no tokens, an empty decoded text and
the digest of the empty string. Repeated rows are encoded alike. The output holds
the named id column and the results only.
"""

from __future__ import annotations

import hashlib
import json
import re
import string
import struct
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starmart.llm.batches import as_bytes, keyed_texts, slices

WORD_END = "</w>"
MAX_CACHED = 80 << 20  # bytes, about, of remembered pieces and their ids
_ENTRY = 190  # bytes that an entry takes besides its contents
# Printable characters that NFC and white-space rules leave alone, and whose letter and number classes are settled.
_PLAIN = re.compile("[!-~¡-ɏ]+")
_LONG = 64  # symbols of a word whose endings are not remembered


class Automaton:
    """Arc labels, the state each label leads to, and which states may read it."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.labels = {i: token for token, i in vocab.items()}
        self.vocab = vocab
        made = {a + b for a, b in merges}
        order = [token for token in vocab if token not in made] + [a + b for a, b in merges]
        row = {token: k for k, token in enumerate(order)}
        start, end = 0, 1
        capacity = 2 + sum(not token.endswith(WORD_END) for token in order)
        reads = np.zeros((len(order), capacity // 8 + 1), np.uint8)
        leads = [end if token.endswith(WORD_END) else start for token in order]
        shared = np.zeros(capacity + 8, np.int64)  # labels that lead to each state
        base = len(order) - len(merges)
        reads[:base, 0] = 1 << start
        for k in range(base):
            shared[leads[k]] += 1
        shared[start] += 1  # a word also begins there
        states = 2
        for known, (a, b) in enumerate(merges, start=base):
            u, v = row[a], row[b]
            state, beyond = leads[u], leads[v]
            leads[known] = beyond
            shared[beyond] += 1
            if not reads[v, state >> 3] >> (state & 7) & 1:
                continue  # the pair can no longer meet, so the new label is never read
            if shared[state] > 1:  # others lead here too: give u a state of its own
                arcs = (reads[:known, state >> 3] >> (state & 7)) & 1
                reads[:known, states >> 3] |= arcs << (states & 7)
                shared[state] -= 1
                state, leads[u] = states, states
                shared[state] = 1
                states += 1
            reads[v, state >> 3] &= 0xFF ^ (1 << (state & 7))
            reads[known] = reads[u]
        width = states // 8 + 1
        rows: dict[bytes, bytes] = {}  # many labels are readable from the same states
        self.arcs = {}
        for token, k in row.items():
            bits = reads[k, :width].tobytes()
            self.arcs[token] = (_pack([vocab[token]]), leads[k], rows.setdefault(bits, bits))
        self.readers = {packed: bits for packed, _, bits in self.arcs.values()}
        self.reach: dict[str, int] = {}  # length of the longest label by its first four symbols
        for token in self.arcs:
            label = token.removesuffix(WORD_END)
            self.reach[label[:4]] = max(self.reach.get(label[:4], 3), len(label))

    def extend(self, word: str, ids_of: Mapping[str, bytes]) -> bytes:
        """The packed ids of a word, given those of its endings.

        Without its first token a correct tokenization is that of the rest, and only one first token fits it.
        """
        n, arcs = len(word), self.arcs
        end = self.reach.get(word[:4], 3)
        if end >= n:
            arc = arcs.get(word + WORD_END)
            if arc is not None and arc[2][0] & 1:  # readable where words begin
                return arc[0]
            end = n - 1
        while end:
            arc = arcs.get(word[:end])
            if arc is not None and arc[2][0] & 1:
                rest, state = ids_of[word[end:]], arc[1]
                if self.readers[rest[:4]][state >> 3] >> (state & 7) & 1:
                    return arc[0] + rest
            end -= 1
        raise ValueError(f"not in the vocabulary's symbols: {word!r}")

    def encode(self, word: str) -> bytes:
        """The packed ids of a word given in the vocabulary's symbols, its last one marked as the word's end."""
        n, arcs, reach = len(word), self.arcs, self.reach
        at, state, end = 0, 0, min(n, reach.get(word[:4], 3))
        taken, dead = [], set()  # arcs followed; places from which no path leads to the word's end
        while at < n:
            while end > at:
                arc = arcs.get(word[at:end] if end < n else word[at:] + WORD_END)
                if arc is not None and arc[2][state >> 3] >> (state & 7) & 1 and (end, arc[1]) not in dead:
                    taken.append((at, state, end, arc[0]))
                    at, state, end = end, arc[1], min(n, end + reach.get(word[end : end + 4], 3))
                    break
                end -= 1
            else:  # the longest arcs led nowhere: step back and try a shorter one
                dead.add((at, state))
                at, state, end, _ = taken.pop()
                end -= 1
        return b"".join(arc[3] for arc in taken)


@lru_cache(maxsize=2)
def compile_tokenizer(path: str) -> tuple[str, Automaton]:
    """The tokenizer file's text and the automaton of its merges."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    model = json.loads(text)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return text, Automaton(model["vocab"], merges)


class Remembered(dict):
    """What ``make`` gives for each piece of text; forgets everything when its memory reaches a bound."""

    def __init__(self, make):
        super().__init__()
        self.make, self.room = make, MAX_CACHED

    def __missing__(self, piece):
        value = self.make(piece)
        size = len(piece) + len(value) + _ENTRY
        if size > self.room:
            self.clear()
            self.room = MAX_CACHED
        self.room -= size
        self[piece] = value
        return value


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes white-space-free pieces of text: splits them into words and runs the automaton."""

    def __init__(self, text: str, automaton: Automaton):
        spec = json.loads(text)
        self.automaton = automaton
        library = Tokenizer.from_str(text)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # The printable stand-in of each byte, in the order of the byte-level alphabet.
        kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(kept)]
        self.symbols = {b: chr(b) for b in kept} | {b: chr(256 + k) for k, b in enumerate(rest)}
        self.labels = automaton.labels | {i: t for t, i in self.special.items()}
        self.word = Remembered(lambda word: automaton.extend(word, self.word) if len(word) <= _LONG else automaton.encode(word))
        self.piece = Remembered(lambda piece: self.encode(piece.decode()))

    def _plain(self, piece: str) -> bytes:
        if _PLAIN.fullmatch(piece):
            piece = piece.lower()
            start = piece.rstrip(string.punctuation)
            if start.isalpha():  # letters are alike to the pattern, so one stands for all
                words = [start, *self.words.findall("a" + piece[len(start) :])[1:]]
            else:
                words = self.words.findall(piece)
            if not piece.isascii():
                words = ["".join(map(self.symbols.__getitem__, w.encode())) for w in words]
        else:
            words = [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(piece))]
        return self.word[words[0]] if len(words) == 1 else b"".join(map(self.word.__getitem__, words))

    def encode(self, piece: str) -> bytes:
        """The piece's ids as little-endian 32-bit integers."""
        if "<|" not in piece or not self.special:
            return self._plain(piece)
        parts = self.at_special.split(piece)
        return b"".join(_pack([self.special[p]]) if p in self.special else self._plain(p) for p in parts if p)


_ENCODERS: dict[str, Encoder] = {}


def task_encoder(name: str, compiled) -> Encoder:
    """This process's encoder for a broadcast tokenizer; its caches outlive the task."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(*compiled.value)
    return _ENCODERS[name]


def share(spark: SparkSession, path: str):
    """A name for the tokenizer and its compiled tables on every executor; their size depends on the vocabulary alone."""
    text, automaton = compile_tokenizer(path)
    return hashlib.sha256(text.encode()).hexdigest(), spark.sparkContext.broadcast((text, automaton))


def _ids(batch: pa.RecordBatch, encoder: Encoder) -> pa.ListArray:
    ids = [b"".join(map(encoder.piece.__getitem__, body.split())) for body in as_bytes(batch.column("text"))]
    ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _labels(column: pa.ListArray, labels: dict[int, str]) -> pa.Array:
    ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return pa.array([" ".join(map(labels.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.string())


def encode(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """The token ids of every text: ``doc_id`` and ``ids``.

    ``tokenizer`` is the path of a tokenizer file. With ``decoded``, the ids are
    decoded again in the same task, into a further column.
    """
    rows = keyed_texts(docs, doc_id, text)
    name, compiled = share(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = task_encoder(name, compiled)
        for batch in slices(batches):
            ids = _ids(batch, encoder)
            more = {"decoded": _labels(ids, encoder.labels)} if decoded else {}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": ids} | more)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the labels of the arcs that the ids name, joined by single spaces."""
    name, compiled = share(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = task_encoder(name, compiled).labels
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*part.columns, _labels(part.column("ids"), labels)], [*part.schema.names, "decoded"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.select("doc_id", "ids").schema)
    return encoded.select("doc_id", "ids").mapInArrow(run, f"{fields}, decoded string")
