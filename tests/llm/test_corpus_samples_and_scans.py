"""Target samples, token alignment and secret scans against brute force; independence of rows and empty tables.  All texts,
credentials included, are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from kirana.llm import alignment, importance, language, quality_model, secrets
from kirana.llm.grouping import stored

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD = ["", None, "  ", "one", "a b c d e", "a b c d e", "é ÉÀ " * 70, "x" * 5000, "\n\t", "2 + 2 = 4!"]


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


def test_sample_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(importance, "_PART_BYTES", 40)  # so that these texts are read in several parts
    texts = ODD + [f"w{i % 7} common-word W{i % 3} é{i} " * (1 + i % 9) for i in range(90)]
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[40], rows[40]], "doc_id long, text string, score int, rank int").repartition(3)
    target = ["w1 common é5", None, "w1 w1 w1"]
    counts = [importance.bucket_counts(spark.createDataFrame([(t,) for t in part], "text string"), buckets=500)
              for part in ([r.text for r in docs.collect()], target)]
    for found, part in zip(counts, ([r.text for r in docs.collect()], target)):
        assert Counter(b for t in part for b in _features(t)[1]) == {b: n for b, n in enumerate(found.tolist()) if n}
    gains = importance.bucket_gains(*counts)
    scored = importance.with_noise(importance.weigh_texts(docs, gains), seed=7)
    got = importance.draw_sample(scored, percent=30, least_words=4).collect()
    want = []
    for i, text, *_ in [*rows, rows[40], rows[40]]:
        words, found = _features(text)
        weight = int(sum(gains[b] for b in found))
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        want.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw)))))
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    eligible = sorted((-r[4], r[0]) for r in want if r[1] >= 4)
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(eligible) * 30 // 100 + 1))
    assert [(-r.score, r.id) for r in drawn] == eligible[:len(drawn)]


def test_kth_key_among_repeated_keys(spark):
    keys = [5] * 40 + list(range(60)) + [None] * 3
    rows = spark.createDataFrame([(k,) for k in keys], "key int").where("key is not null")
    ordered = sorted(k for k in keys if k is not None)
    assert [importance.kth_key(rows, k, pivots=3) for k in (1, 6, 30, 100)] == [ordered[k - 1] for k in (1, 6, 30, 100)]


@needs_tokenizers
def test_aligned_groups_hold_the_same_bytes(spark):
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary:
        tokenizer_json = vocabulary.read()
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as model:
        piece_model = model.read()
    texts = ODD + ["naïve 日本語 text 👩‍👩‍👧 emoji👍🏽", "a ▁ changed by one model", "<|endoftext|> <s> plain", "don't  stop\n\nnow ", " x", "ok 👍 a 👍 b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    aligned = stored(alignment.align_tokens(docs, tokenizer_json, piece_model), "aligned")
    aligner, links, counts = alignment.TokenAligner(tokenizer_json, piece_model), {}, Counter()
    for row in aligned.collect():
        text, found = texts[row.id], []
        if not text or "▁" in text:
            assert (row.n_a, row.n_b, row.groups, row.links) == (0, 0, "", b"")
        else:
            a = aligner.first.encode(" " + text, add_special_tokens=False).ids
            groups = [[list(map(int, side.split(","))) for side in group.split("|")] for group in row.groups.split(";")]
            assert [i for group in groups for i in group[0]] == a
            assert [i for group in groups for i in group[1]] == aligner.second.encode(text)
            sides = [(b"".join(aligner.first_bytes[i] for i in x), b"".join(aligner.second_bytes[i] for i in y)) for x, y in groups]
            assert all(x == y for x, y in sides) and b"".join(x for x, _ in sides).decode() == " " + text
            for x, y in groups:  # no group can be cut further
                ends = [set(np.cumsum([len(table[i]) for i in side])) for table, side in ((aligner.first_bytes, x), (aligner.second_bytes, y))]
                assert len(ends[0] & ends[1]) == 1
            found = [(x[-1], y[-1]) for x, y in groups]
        links[row.id] = found
        counts.update(found)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert {r.id: (r.n_links, r.n_best, r.count_sum) for r in alignment.rate_links(aligned).collect()} == {
        i: (len(found), sum(counts[pair] == highest[pair[1]] for pair in found), sum(counts[pair] for pair in found))
        for i, found in links.items()}


def test_secrets_match_brute_force_and_owners(spark):
    key, shared, live = "AKIA" + "Q7" * 8, "Ab3" * 8, "Zx9" * 8
    texts = ODD + [f"é PASSWORD: 'hunter2hunter2' {shared}", f"{live} token=abc secret=short api-key", f"{shared} {key} {'0af' * 12}",
                   "token=" + "ab12" * 8, "secret: token: longenough1", f"AKIA1 {key} " * 600, f"{live}"]
    rows = [(i, t, "own" if i in (11, 16) else f"o{i}", 1) for i, t in enumerate(texts)]
    got = secrets.find_secrets(spark.createDataFrame([*rows, rows[11]], "doc_id long, text string, source string, spans int").repartition(3))
    found = got.collect()
    assert len(found) == len(rows) + 1
    assign = r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))"""
    for row in found:
        text = texts[row.doc_id] or ""
        want = [(m.start(), order, kind, m.end()) for order, (kind, pattern, least) in enumerate((
            ("assign", assign, 8), ("access", "(AKIA[A-Z0-9]+)", 16), ("hex", "([0-9a-f]+)", 32)))
            for m in re.finditer(pattern, text) if len(m[1]) >= least]
        assert [(s.start, s.kind, s.end) for s in row.spans if s.kind != "keylike"] == [(a, kind, b) for a, _, kind, b in sorted(want)]
        keylike = {text[s.start:s.end]: (s.owners, s.repositories) for s in row.spans if s.kind == "keylike"}
        assert keylike == ({live: (1, 2)} if row.doc_id in (11, 16) else {})


def test_a_text_scores_the_same_in_any_company(spark):
    texts = ["Some words here.", " " * 4000, "\n\n  again, words; and more", None, "x! " * 300]
    draw = np.random.default_rng(1)
    model = quality_model.AttentionModel().fit(draw.random((40, quality_model.WIDTH)), np.arange(0, 40, 2), np.arange(20) % 2, 20)

    def scores(order):
        docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").coalesce(1)
        return {r.doc_id: r.quality_score for r in quality_model.score_quality(docs, model).collect()}

    together = scores(range(5))
    assert together == scores([4, 1, 3, 0, 2]) == {i: scores([i])[i] for i in range(5)}


def test_nothing_is_told_without_a_learned_language(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [(r.lang_pred, r.lang_score) for r in language.identify(docs, language.learn({})).collect()] == [("und", 0.0)]
