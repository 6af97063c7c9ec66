"""Tokens, packing, rules, fingerprints and models on small made-up rows."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from starmart.llm import bpe_automaton, masked_lm, packing, pu_quality, quality_rules, winnowing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_library_and_decodes_back(spark, docs, texts, odd_rows):
    more = {1001: "don't I'LL <|endoftext|>x\x85y \x1cz ΑΣ 🎉🎉 ½² İ", 1002: "=-=-" * 40}
    every = docs.select("doc_id", "text").union(spark.createDataFrame(list(more.items()), "doc_id long, text string"))
    library = Tokenizer.from_file(PATH)
    got = bpe_automaton.encode(every, PATH, decoded=True).collect()
    assert len(got) == len(odd_rows) + 2
    for r in got:
        ids = library.encode((texts | more)[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    again = bpe_automaton.decode(bpe_automaton.encode(every, PATH), PATH).collect()
    assert {r.doc_id: r.decoded for r in again} == {r.doc_id: r.decoded for r in got}


def test_words_take_the_encoding_of_their_remembered_endings():
    rng = random.Random(2)
    parts = ["th", "ing", "'s", "er", "re", "tion", "é", "ß", "7", "...", "'", "Ab", "x"]
    pieces = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]  # some beyond the length of remembered endings
    library, encoder = Tokenizer.from_file(PATH), bpe_automaton.Encoder(*bpe_automaton.compile_tokenizer(PATH))
    for piece in pieces:
        ids = library.encode(piece, add_special_tokens=False).ids
        assert np.frombuffer(encoder.piece[piece.encode()], np.uint32).tolist() == ids
    one = bpe_automaton.Encoder(*bpe_automaton.compile_tokenizer(PATH))
    assert one.piece[b"unthinkingly"] and any("unthinkingly".endswith(word) for word in one.word if word != "unthinkingly")


def test_remembered_pieces_are_bounded_by_their_size(monkeypatch):
    monkeypatch.setattr(bpe_automaton, "MAX_CACHED", 50_000)
    made = bpe_automaton.Remembered(lambda piece: piece * 4)
    for k in range(200):
        assert made[b"%d" % k * 500] == b"%d" % k * 2000
        assert sum(len(piece) + len(value) for piece, value in made.items()) <= 50_000


def test_sequences_are_gapless_and_hold_every_piece(docs, odd_rows):
    pieces = packing.cut(docs, PATH, capacity=64)
    rows = packing.pack(pieces, capacity=64, group_pieces=20).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == sorted((r.doc_id, r.piece, r.length) for r in pieces.collect())
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.1 * sum(filled.values()) / 64 + 1


def test_exchanges_save_a_bin_that_best_fit_needs():
    rng = random.Random(4)
    saved = 0
    for _ in range(60):
        lengths = [rng.randint(20, 60) for _ in range(30)]
        first = packing.best_fit(lengths, 100)
        better = packing.improve([list(b) for b in first], lengths, 100)
        assert sorted(p for b in better for p in b) == list(range(30))
        assert all(sum(lengths[p] for p in b) <= 100 for b in better)
        saved += len(first) - len(better)
    assert saved > 0


def test_rules_measure_repeats_and_policies_read_the_ledger(docs, odd_rows):
    rows = quality_rules.ledger(docs).select("doc.doc_id", "n_words", "n_repeat_words", "n_symbols", "failures").collect()
    assert len(rows) == len(odd_rows)
    long = next(r for r in rows if r.n_words == 3000)
    assert long.n_repeat_words == 3000 and long.failures & 2
    blank = [r for r in rows if r.n_words == 0]
    assert len(blank) == 3 and all(r.failures == 1 for r in blank)
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.failures == 0 for r in rows)
    table = quality_rules.ablation(quality_rules.ledger(docs), [quality_rules.BASE_POLICY, quality_rules.FULL_POLICY]).collect()
    found = {(r.policy, r.rule): (r.failing, r.only_here) for r in table}
    assert found["base-1", "few_words"] == (sum(r.failures & 1 for r in rows), sum(r.failures & 3 == 1 for r in rows))


def test_a_shared_passage_shares_a_fingerprint(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(str(rng.randint(0, 10**6)) for _ in range(n))
    passage = words(8)  # gram + window - 1 words
    rows = [(f"{words(rng.randint(0, 30))} {passage} {words(9)}", f"{words(5)} {passage}") for _ in range(30)] + [(None, ""), ("a b", "a b")]
    df = spark.createDataFrame(rows, "one string, other string")
    df = winnowing.with_fingerprint(winnowing.with_fingerprint(df, "one", "f"), "other", "g")
    df = df.select("one", winnowing.positions("f").alias("at"), winnowing.hashes("f").alias("f"), winnowing.hashes("g").alias("g"))
    got = df.select("one", "at", winnowing.likeness("f", "g").alias("near")).collect()
    assert all(r.near > 0 for r in got) and [r.near for r in got[-2:]] == [1.0, 1.0]
    assert all(r.at == sorted(r.at) for r in got)


def test_good_texts_score_higher_without_bad_examples(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(60)) + "." for _ in range(300)]
    bad = [" ".join(word() + "###" for _ in range(60)) for _ in range(75)]
    docs = spark.createDataFrame(list(enumerate(good + bad)) + [(999, None)], "doc_id long, text string")
    model = pu_quality.train(docs, docs.where("doc_id < 150"), prior=0.8)
    scores = {r.doc_id: r.score for r in pu_quality.score(docs, model).collect()}
    right = [scores[i] >= 0.5 for i in range(150, 300)] + [scores[i] < 0.5 for i in range(300, 375)]
    assert np.mean(right) > 0.95 and 0 <= scores[999] <= 1
    assert pu_quality.train(docs, docs.where("false"), prior=0.8) is None


def test_the_language_model_prefers_the_order_it_learned(spark):
    phrase = "we sail over the wide cold sea and then back home again".split()
    mixed = random.Random(6).sample(phrase, len(phrase))
    rows = [(i, " ".join(phrase * 400)) for i in range(100)] + [(200, " ".join(mixed * 20)), (201, None), (202, " ")]
    got = {r.doc_id: r for r in masked_lm.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].mean_log_probability > got[200].mean_log_probability + 0.5
    assert (got[201].n_words, got[201].log_likelihood, got[202].mean_log_probability) == (0, 0.0, None)


def test_words_within_a_group_depend_on_their_neighbours():
    grouped = {}
    for k in range(5000):
        grouped.setdefault(masked_lm.group_number(b"w%d" % k), []).append(f"w{k}")
    one, two = next(iter(grouped.values()))[:2]
    known = masked_lm.Vocabulary({f"f{k}": 1000 for k in range(200)} | {one: 500, two: 500}, {0: 7})
    rng, numbers = random.Random(9), {word.decode(): number for word, number in known.numbers.items()}
    texts = [rng.choice((f"f0 f1 {one} f2 f3", f"f4 f5 {two} f6 f7")) for _ in range(4000)]
    tokens = np.array([n for text in texts for n in [known.size] * 2 + [numbers[w] for w in text.split()]] + [known.size] * 2, np.int32)
    weights = masked_lm.start_weights(known)
    squares = [np.full_like(w, 1e-4) for w in weights]
    for _ in range(100):
        masked_lm.learn(tokens, np.flatnonzero(tokens != known.size), weights, squares, known)
    context = np.array([numbers[w] for w in ("f0", "f1", one, "f2", "f3")], np.int32)
    logs = []
    for context[2] in range(known.size):
        logs.append(masked_lm.log_probabilities(context, np.array([2]), weights, known)[0])
    assert np.isclose(np.exp(logs).sum(), 1, atol=1e-3)
    assert logs[numbers[one]] > logs[numbers[two]] + 1


def test_language_model_scores_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "GROUP_WORDS", 3000)
    monkeypatch.setattr(masked_lm, "FAN_IN", 3)  # so that weights are averaged in several levels
    rng = random.Random(10)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(rng.randint(0, 300)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(map(tuple, masked_lm.score(docs.repartition(n)).select("doc_id", "n_words", "log_likelihood").collect())) for n in (1, 7))
    assert len(one) == 200 and np.allclose(one, many, rtol=1e-6)


def test_every_word_is_learned_from_once():
    at = np.arange(2, 1003)
    turns = [masked_lm.masked(at, turn) for turn in range(masked_lm.ROUNDS)]
    assert np.array_equal(np.sort(np.concatenate(turns)), at)


def test_words_that_share_a_group_have_probabilities_of_their_own(spark, monkeypatch):
    rng = random.Random(8)
    frequent = [f"f{k}" for k in range(192)]
    rows = [(i, " ".join(frequent + [f"r{int(rng.paretovariate(0.7))}" for _ in range(90)])) for i in range(60)] + [(7, "R1 unique r2"), (7, "R1 unique r2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shares = masked_lm.word_shares(masked_lm.word_counts(docs.selectExpr("doc_id", "lower(text) AS text")))
    mass = {}
    for r in shares.collect():
        group = masked_lm.group_number(r.word.encode())
        mass[group] = mass.get(group, 0) + np.exp(r.share)
    assert np.allclose(list(mass.values()), 1)
    assert 0 < len(masked_lm.most_counted(shares, 200)) <= 200
    carried = sorted((r.doc_id, r.n_words, r.log_likelihood) for r in masked_lm.score(docs).collect())
    monkeypatch.setattr(masked_lm, "COUNTED", 5)  # most words now meet their counts in the join
    joined = sorted((r.doc_id, r.n_words, r.log_likelihood) for r in masked_lm.score(docs).collect())
    assert len(carried) == len(rows) and np.allclose(carried, joined, rtol=1e-4)


def test_rare_words_are_stored_as_hashes(spark):
    texts = spark.createDataFrame([(1, "one two two"), (2, "")], "doc_id long, text string")
    known, others = masked_lm.vocabulary(masked_lm.word_counts(texts))
    shares = masked_lm.word_shares(others)
    rows = masked_lm.number_words(texts, known, shares.where("false"), 1).selectExpr("doc_id", "rare", "array(xxhash64('one'), xxhash64('two'), xxhash64('two')) AS hashes")
    assert {r.doc_id: r.rare for r in rows.collect()} == {1: rows.first().hashes, 2: []}


def test_empty_tables(nothing):
    assert packing.pack(packing.cut(nothing, PATH)).count() == 0
    assert bpe_automaton.encode(nothing, PATH).count() == 0
    assert quality_rules.ledger(nothing).count() == 0
    assert masked_lm.score(nothing).count() == 0
