"""The corpus operators against brute force, round trips and held-out accuracy, with odd rows.  All texts are made up."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from kirana.llm import (byte_bpe, jaccard_join, language, packing, quality_model, quality_rules, queries, repeated_passages,
                        token_shards, warc)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, lang string, node string"
ODD = ["", None, "  ", "one", "a b c d e", "a b c d e", "é " * 70, "x" * 5000]


def _texts(seed: int, count: int, words: int = 80) -> list[str]:
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(words)) for _ in range(count)]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], DOCS).repartition(3)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_match_brute_force(spark):
    base = _texts(1, 12)
    draw, texts = random.Random(2), list(ODD)
    for text in base:
        texts.append(text)
        for edits in (1, 2, 3, 4, 5):
            words = text.split()
            for _ in range(edits):
                words[draw.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(_frame(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_repeated_passage_is_found_and_cut(spark):
    passage, *others = _texts(3, 6, 60)
    texts = [*ODD, others[0] + " " + passage, others[1], others[2] + "\n" + passage + " " + others[3]]
    docs = _frame(spark, texts)
    found = repeated_passages.repeated_passages(docs)
    assert [(r.doc_id, r.start_word, r.n_words, r.source_doc_id) for r in found.where("doc_id >= 8").collect()] == [(10, 60, 60, 8)]
    left = {r.doc_id: r.text for r in repeated_passages.without_passages(docs, found).collect()}
    assert left[10] == others[2] + "\n" + others[3] and left[8] == texts[8] and left[1] is None


def test_exact_repeats_are_found_among_variants_of_one_passage(spark):
    """Made-up texts: 60-word passages that share 40 words, each held by several documents in mixed order."""
    common, *ends = _texts(11, 41, 40)
    variants = [common + " " + " ".join(end.split()[:20]) for end in ends]
    order = [*range(40), *random.Random(12).choices(range(40), k=160)]
    around = _texts(13, len(order), 30)
    docs = _frame(spark, [f"{text} {variants[v]}" for text, v in zip(around, order)])
    met = {(r.doc_id, r.source_doc_id) for r in repeated_passages.repeated_passages(docs).collect()
           if r.n_words >= 60}
    assert met >= {(doc, order.index(v)) for doc, v in enumerate(order) if order.index(v) < doc}


def _near_copies_around_a_common_text() -> list[str]:
    """Made-up texts: 40 words are common to all; texts i and i + 40 also share the words around these, but for one."""
    common, *rest = _texts(21, 161, 40)
    begins, ends, before, after = (rest[i::4] for i in range(4))
    texts = []
    for edited in ("one", "other"):
        for begin, end, *around in zip(begins, ends, before, after):
            around = around if edited == "one" else [" ".join(reversed(text.split())) for text in around]
            texts.append(" ".join([around[0], *begin.split()[:5], edited, common, *end.split()[:5], around[1]]))
    return texts


def test_near_copies_are_found_around_a_text_common_to_many(spark):
    found = repeated_passages.repeated_passages(_frame(spark, _near_copies_around_a_common_text()))
    met = {(r.doc_id, r.source_doc_id) for r in found.collect() if r.n_words >= 50}
    assert met >= {(i + 40, i) for i in range(40)}


def test_near_copies_are_found_between_two_other_passages(spark):
    """Made-up texts: 40 words are common to all; texts i + 80 and i + 120 also share 12 words on each side, which texts i and i + 40 hold."""
    common, *rest = _texts(31, 161, 60)
    common = " ".join(common.split()[:40])
    begins, ends, before, after = (rest[i::4] for i in range(4))
    texts = [f"{passage} {text}" for passage, text in zip(begins + ends, before + after)]
    for begin, end, *around in zip(begins, ends, before, after):
        first, last = (" ".join(reversed(text.split())) for text in around)
        texts.append(" ".join([first, *begin.split()[-12:], "one", common, *end.split()[:12], last]))
    texts += [f"{begin} other {common} {end}" for begin, end in zip(begins, ends)]
    found = repeated_passages.repeated_passages(_frame(spark, texts)).collect()
    met = {(r.doc_id, r.source_doc_id) for r in found if r.n_words >= 50}
    assert met >= {(i + 120, source) for i in range(40) for source in (i, i + 40, i + 80)}


@needs_tokenizers
def test_prefix_encoder_equals_rank_merging():
    import tiktoken
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD] + _texts(5, 5) + ["it's  two\n\n blanks ", "日本語 12"]
    ids = byte_bpe.TextEncoder(ranks).encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [plain.encode_ordinary(t) for t in texts]
    table = byte_bpe.PrefixTokens(byte_bpe.Vocabulary(ranks), b"the national interest")
    table.replace(4, 8, b"irra")
    table.append(b"ing")
    assert table.tokens() == table.vocabulary.merged(b"the irraonal interesting")


@needs_tokenizers
def test_pieces_of_unevenly_spaced_texts_are_encoded_once():
    encoder = byte_bpe.TextEncoder(byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")))
    texts = ["two  blanks\n\nbetween words", " a blank first"]
    ids = encoder.encode(texts)
    encoder.vocabulary = None
    assert encoder.encode(texts[::-1]) == ids[::-1]


@needs_tokenizers
def test_frequent_words_stay_encoded_when_others_are_forgotten(monkeypatch):
    for name in ("REMEMBERED_WORDS", "REMEMBERED_PIECES"):
        monkeypatch.setattr(byte_bpe, name, 4, raising=False)
    encoder = byte_bpe.TextEncoder(byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")))
    ids = [encoder.encode([f"a frequent word{i} more{i}", "a frequent"])[1] for i in range(8)]
    assert not set(encoder.words) | set(encoder.words.older) >= {"word0", "more0"}
    encoder.vocabulary = None
    assert encoder.encode(["a frequent"]) == ids[:1]


@needs_tokenizers
def test_packing_and_shards_hold_every_id_once(spark, out_dir):
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    docs, encode = _frame(spark, ODD + _texts(6, 20)), packing.token_encoder(ranks)
    want = {r.doc_id: [*encode(r.text or "").tolist(), 0] for r in docs.collect()}
    pieces = packing.pack_documents(docs, ranks, sequence_tokens=64, pooled_tokens=500).collect()
    got, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        got.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
        filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
    assert got == want and all(size & (size - 1) == 0 and size <= 64 for size in filled.values())
    total = token_shards.write_training_order(docs, ranks, f"{out_dir}/shards", 3, sequence_tokens=64, shard_sequences=16)
    rows = token_shards.read_training_order(spark, f"{out_dir}/shards", 0, 64, 16).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    late = token_shards.read_training_order(spark, f"{out_dir}/shards", 20, 64, 16).collect()
    assert {(r.slot, bytes(r.tokens)) for r in late} == {(r.slot, bytes(r.tokens)) for r in rows if r.slot >= 20}
    held = np.concatenate([np.frombuffer(r.tokens, "<u2") for r in rows])
    assert np.count_nonzero(held) == sum(np.count_nonzero(ids) for ids in want.values())


def test_segments_do_not_change_code_lengths():
    trees = language.learn({"a": ["the cat sat on the mat " * 20], "b": ["der hund lag auf dem rasen " * 20]})
    text = np.frombuffer(b"the dog sat on the rasen " * 60, np.uint8)
    whole = language.code_lengths(trees, text, np.array([0, len(text)]))[0]
    state, bits = trees.roots.copy(), np.zeros(2)
    for byte in text:
        bits += trees.costs[state, trees.symbols[byte]]
        state = trees.following[state, trees.symbols[byte]]
    assert np.allclose(whole, bits)


def test_text_counts_need_little_memory_for_large_batches(spark, monkeypatch):
    docs = spark.createDataFrame([("",)], "text string")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda rows, run, schema: run)
    batch = pa.RecordBatch.from_arrays([pa.array(_texts(8, 20, 400) * 200)], ["text"])  # 8 MB
    tracemalloc.start()
    rows = sum(part.num_rows for part in quality_rules.text_statistics(docs)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 4000 and peak < 60e6


def test_odd_texts_have_defined_results(spark):
    docs = _frame(spark, ODD)
    trees = language.learn({"en": ["a b c"]})
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, trees).collect()} == dict(
        enumerate(["und", "und", "und", "en", "en", "en", "en", "en"]))
    counts = {r.doc_id: (r.n_words, r.word_chars, r.n_repeat_words) for r in quality_rules.text_statistics(docs).collect()}
    assert counts == dict(enumerate([(0, 0, 0)] * 3 + [(1, 3, 0), (5, 5, 0), (5, 5, 0), (70, 70, 70), (1, 5000, 0)]))
    scores = quality_model.score_quality(docs, quality_model.AttentionModel()).collect()
    assert len(scores) == 8 and all(0 <= r.quality_score <= 1 for r in scores)
    none = docs.where("false")
    assert jaccard_join.similar_groups(none).count() == repeated_passages.repeated_passages(none).count() == 0


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    named = queries.document_language(spark, sf001).join(docs, "doc_id").where("held_out and lang is not null")
    assert named.where("lang_pred = lang").count() >= 0.95 * named.count()
    judged = queries.document_rules(spark, sf001).join(labels, "doc_id").where("not base_failed")
    assert judged.where("kept = (quality = 1)").count() >= 0.95 * judged.count()


def test_warc_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><script>x='</p>'</script></head><body><p>one<br>two</p><a href='/c?d=1&amp;e'>l</a>"
    rows = [("<urn:uuid:1>", "http://a/", "2025-01-01T00:00:00Z", {"Server": "s"}, page), (None, None, None, None, None)]
    made = spark.createDataFrame(rows, "record_id string, target_uri string, date string, headers map<string,string>, payload string")
    got = warc.derived_records(made).collect()
    texts = [bytes(r.record).split(b"\r\n\r\n", 1)[1].decode() for r in got]
    assert len(got) == 4 and texts[1] == "one\ntwo\nl" and '"links": ["/c?d=1&e"]' in texts[0] and texts[3] == ""
    assert all(r.refers_to == "<urn:uuid:1>" for r in got[:2])
