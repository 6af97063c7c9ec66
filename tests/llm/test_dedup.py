"""Duplicate removal compared with brute force over small made-up rows."""

import random
import re

import numpy as np
import xxhash

from starmart.llm import lines, repeats, simhash
from starmart.llm.components import connected_components


def test_lines_go_if_their_run_occurred_earlier(docs, texts, odd_rows):
    got = lines.remove_lines(docs, run=3).select("doc.doc_id", "text", "n_removed").collect()
    seen, want = set(), {}
    for i, text in texts.items():
        every = (text or "").split("\n")
        full = [k for k, line in enumerate(every) if line.strip()]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(every[j] for j in full[k : k + 3])
            if window in seen:
                gone.update(range(full[k], full[k + 2] + 1))
            seen.add(window)
        want[i] = (None if text is None else "\n".join(x for k, x in enumerate(every) if k not in gone), len(gone))
    assert len(got) == len(odd_rows)
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want
    assert sum(n for _, n in want.values()) > 15


def test_long_passages_go_in_runs_of_one_or_two_lines(spark):
    rng = random.Random(5)
    pool = [" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n)) for n in (3, 4, 20, 30, 30, 31, 50, 51, 60, 70)] + ["", " \t"]
    texts = [pool[8], pool[8], pool[3] + "\n\n" + pool[4], pool[3] + "\n" + pool[4], pool[6], pool[6]]
    texts += ["\n".join(rng.choice(pool) for _ in range(rng.randint(1, 12))) for _ in range(40)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        every = text.split("\n")
        full = [k for k, line in enumerate(every) if line.strip()]
        gone = set()
        for k in range(len(full)):
            for at in (full[k : k + 1], full[k : k + 2], full[k : k + 3]):
                window = tuple(every[j] for j in at)
                if len(at) == 3 or len(" ".join(window).split()) > 50:
                    if (window, i, k) not in seen and window in seen:
                        gone.update(range(at[0], at[-1] + 1))
                    seen |= {window, (window, i, k)}
        want[i] = "\n".join(x for k, x in enumerate(every) if k not in gone)
    got = lines.remove_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.text for r in got.select("doc.doc_id", "text").collect()} == want
    assert (want[1], want[3], want[5]) == ("", "", pool[6])


def test_documents_keep_their_columns(docs):
    assert lines.drop_repeated_lines(docs).columns == docs.columns
    assert repeats.drop_repeats(docs).columns == docs.columns


def _repeated(texts, length):
    seen, want = set(), {}
    for i, text in texts.items():
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - length + 1):
            if body[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(body[k : k + length])
        want[i] = np.frombuffer(body, np.uint8)[~gone].tobytes()
    return want


def test_repeated_strings_match_brute_force(docs, texts, odd_rows, monkeypatch):
    want = _repeated(texts, 40)
    for bucket in (32 << 20, 5000):  # a small bucket forces grams to be sorted in parts
        monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket)
        got = repeats.remove_repeats(docs, length=40).select("doc.doc_id", "kept").collect()
        assert len(got) == len(odd_rows)
        assert {r.doc_id: bytes(r.kept) for r in got} == want


def test_long_texts_are_cut_into_segments(spark, monkeypatch):
    rng = np.random.default_rng(2)
    text = "".join(map(chr, rng.integers(97, 123, 700)))
    rows = {1: text, 2: text[100:400] + "|" + text[350:], 3: text[:90]}
    monkeypatch.setattr(repeats, "SEGMENT", 64)
    found = [repeats.cover(np.frombuffer(text[a : a + 64 + 39].encode(), np.uint8), 40) for a in range(0, 661, 64)]
    assert all(len(f[0]) for f in found)
    got = repeats.remove_repeats(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), length=40)
    assert {r.doc["doc_id"]: bytes(r.kept) for r in got.collect()} == _repeated(rows, 40)


def _simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts, odd_rows, monkeypatch):
    prints = {i: _simhash(t) for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            root[i] = min(root[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    for bucket in (4096, 1):  # tiny buckets are compared in blocks
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        got = simhash.near_duplicates(docs).collect()
        assert len(got) == len(odd_rows)
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
        assert {r.doc_id: r.component_id for r in got} == root
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


def test_different_texts_under_one_id_are_both_kept(spark):
    one, two = (" ".join(f"{w}{k}" for k in range(80)) for w in "ab")
    rows = [(1, one), (1, two), (1, two), (2, one), (3, two), (None, one)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, one), (1, two), (None, one)]


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect() if r.node != r.root}
    assert roots == {k: 0 for k in range(1, 61)} | {101: 100}


def test_empty_tables(nothing):
    assert lines.remove_lines(nothing).count() == 0
    assert repeats.remove_repeats(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
