"""Text operators against brute force, round trips and held-out labels.

All texts, labels and control strings here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from basketlake.llm import (byte_bpe, chat, fingerprints, language_id, licenses, lm_scores,
                            packing, quality, simhash, vector_graph)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, byte_bpe.RANK_FILE)
WORDS = os.path.join(TOKENIZERS, packing.VOCABULARY_FILE)
DOCS = "doc_id bigint, text string, bits string, token_ids string, label string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(300)]
    found: dict[int, str | None] = {i: " ".join(rng.choices(words, k=rng.randint(5, 60)))
                                    for i in range(10, 40)}
    long = " ".join(rng.choices(words, k=3000))
    return found | {1: None, 2: "", 3: " \n", 4: "x", 5: "Été 漢字 😀 it's", 6: long, 7: long,
                    8: long + " end", 9: "a" * 3000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Further columns have names that operators use for their results.
    return spark.createDataFrame([(i, t, "b", "t", "l") for i, t in texts.items()], DOCS)


def _by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


def test_bpe_equals_tiktoken_and_decodes(docs, texts):
    ranks = byte_bpe.read_ranks(RANKS)
    wanted = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={})
    encoded = byte_bpe.encode(docs, RANKS)
    decoded = _by_id(byte_bpe.decode(encoded, RANKS))
    for i, row in _by_id(encoded).items():
        assert row["token_ids"] == wanted.encode_ordinary(texts[i] or "")
        assert decoded[i]["decoded"] == (texts[i] or "").encode()


def test_packing_covers_every_id_once(docs, texts):
    tokenizer = Tokenizer.from_file(WORDS)
    rows = sorted(packing.pack(docs, WORDS, window=64).collect(), key=lambda r: (r[0], r[1]))
    for i, text in texts.items():
        own = [r for r in rows if r["doc_id"] == i]
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
    sizes = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes[r["sequence_id"]]
        sizes[r["sequence_id"]] += r["length"]
    assert all(n & n - 1 == 0 for n in sizes.values())


def test_closest_fill_is_optimal():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter(rng.choices(range(1, 30), k=6))
        room = rng.randint(1, 60)
        sums = {0}
        for n in counts.elements():
            sums |= {s + n for s in sums}
        taken = packing.closest_fill(counts, sorted(counts, reverse=True), room)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in taken.items())


def _groups(n: int, linked) -> list[int]:
    up = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((up[a], up[b]))
                up = [low if x == high else x for x in up]
    return up


def test_simhash_groups_equal_brute_force(docs, texts):
    ids, prints = sorted(texts), []
    for i in ids:
        words = (texts[i] or "").encode().lower().split()
        own = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in own]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(own)))
    groups = _groups(len(ids), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = _by_id(simhash.near_duplicates(docs))
    for k, i in enumerate(ids):
        assert found[i]["fingerprint"] == f"{prints[k]:016x}"
        assert found[i]["component_id"] == ids[groups[k]]


def test_trie_links_connect_all_near_fingerprints():
    rng = np.random.default_rng(0)
    prints = np.sort(rng.integers(0, 1 << 10, 400).astype(np.uint64))
    a, b = simhash.trie_links(np.zeros(400, int), prints, 63, 2)
    near = set(zip(a.tolist(), b.tolist()))
    assert _groups(400, lambda x, y: (y, x) in near or (x, y) in near) == _groups(
        400, lambda x, y: (int(prints[x]) ^ int(prints[y])).bit_count() <= 2)


def test_fingerprints_estimate_similarity(docs, texts):
    found, order = _by_id(fingerprints.edited_fingerprints(docs)), sorted(texts, reverse=True)
    errors = []
    for i, after in zip(order, order[1:] + order[:1]):
        text, other = texts[i] or "", texts[after] or ""
        a, b = (Counter(x.replace("\n", " ").split(" ")) for x in (text, other))
        errors.append(found[i]["near_next"] - sum((a & b).values()) / sum((a | b).values()))
        assert found[i]["n_chars"] == len(text)
        edited = text[:len(text) - len(text) // 2] + other[:len(text) // 2]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert abs(np.mean(errors)) < 0.05
    assert found[6]["fingerprint"] == found[7]["fingerprint"]


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "longer text"), (None, "x"), (2, None)]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = _by_id(fingerprints.edited_fingerprints(odd))
    assert {i: row["n_chars"] for i, row in found.items()} == {1: 11, 2: 0}
    assert fingerprints.edited_fingerprints(odd.where("false")).count() == 0


def test_model_probabilities_sum_to_one(docs, texts):
    found = _by_id(lm_scores.score_all(docs))
    assert len(found) == len(texts) and all(math.isfinite(r["score"]) for r in found.values())
    classes = np.array([lm_scores.CLASSES] * 4 + [0])
    rng = np.random.default_rng(0)
    trainer = lm_scores.Trainer(lm_scores.untrained(np.full(lm_scores.CLASSES, 1 / lm_scores.CLASSES)))
    trainer.train(np.tile(classes, 50), np.arange(4, 250, 5))
    model = trainer.model
    chances = []
    for k in range(lm_scores.CLASSES):
        classes[4] = k
        chances.append(10 ** model.log_chances(classes, np.array([4]))[0])
    assert sum(chances) == pytest.approx(1, abs=1e-4) and rng is not None


def test_scores_count_tokens_as_a_plain_count_does(spark, monkeypatch):
    # A table of few tokens, so that most counts are joined; ids repeat or are missing.
    monkeypatch.setattr(lm_scores.learn, "__defaults__", (50,))
    rng, rows = random.Random(4), []
    for i in range(300):
        rows.append((i // 2 * 2 if i < 40 else i, " ".join(
            "".join(rng.choices("abcDE", k=rng.randint(1, 4))) for _ in range(rng.randint(0, 60)))))
    rows += [(None, "a b c new"), (900, None), (901, " \n"), (902, "ab " * 20_000)]

    def held(i):
        return i is not None and crc32(str(i).encode()) % 7 == 2

    counts = Counter(t for i, text in rows if not held(i) for t in lm_scores.tokens_of(text))
    total, distinct, wanted = sum(counts.values()), len(counts), Counter()
    for i, text in rows:
        tokens = lm_scores.tokens_of(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        wanted[i, held(i), len(tokens), sum(t in counts for t in tokens), total, round(base, 5)] += 1
    found = lm_scores.score_all(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((*tuple(r)[:5], round(r["base_score"], 5)) for r in found) == wanted


def test_model_learns_contexts_of_less_frequent_words_in_all_documents(spark):
    # Made-up texts: 600 words, each always followed by the same one.
    rng, rows = random.Random(9), []
    for i in range(4000):
        first = rng.sample(range(600), 20)
        rows.append((i, " ".join(f"a{k}x b{k}x" for k in first)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = lm_scores.score_all(docs).where("held_out").collect()
    gain = np.mean([(r["score"] - r["base_score"]) / r["n_tokens"] for r in found])
    assert gain > 0.5


def test_languages_are_told_apart_on_held_out_text(spark):
    rng, rows = random.Random(2), []
    for i in range(120):
        lang, parts = rng.choice([("xa", ["tion", "the", "ing"]), ("xb", ["ung", "sch", "ein"])])
        rows.append((i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)), lang))
    rows += [(900, None, "xa"), (901, "12 34", "xb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    samples = language_id.labelled_samples(docs.where("doc_id < 60"))
    found = _by_id(language_id.identify(docs, samples))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[60:120])
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))


def test_phrases_equal_plain_longest_matches():
    rng = random.Random(6)
    samples = {lang: "".join(rng.choices(letters, k=200)) for lang, letters in (("x", "abc"), ("y", "abd"))}
    texts = ["".join(rng.choices("abcde", k=rng.randint(1, 80))) for _ in range(150)] + ["bdbdbd"]
    rates = language_id.CrossParser(samples).phrases(texts)
    for text, rate in zip(texts, rates):
        for sample, found in zip(samples.values(), rate):
            at = count = 0
            while at < len(text):
                size = 1
                while at + size < len(text) and text[at:at + size + 1] in sample:
                    size += 1
                at, count = at + size, count + 1
            assert round(found * len(text)) == count


def _two_languages(n: int, opening: str = "") -> list[tuple[int, str, str]]:
    """Made-up texts of two languages, each after the same opening."""
    rng = random.Random(7)
    parts = {"xa": ["tion", "the", "ing"], "xb": ["ung", "sch", "ein"]}
    return [(i, opening + " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(80)), lang)
            for i in range(n) for lang in [rng.choice(["xa", "xb"])]]


def test_a_shared_opening_does_not_hide_the_language(spark):
    rows = _two_languages(100, "this notice opens every page of the site " * 14)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = _by_id(language_id.identify(docs, language_id.labelled_samples(docs.where("doc_id < 50"))))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)


def test_only_wanted_languages_stay(spark):
    rows = _two_languages(60) + [(90, None, "xa"), (91, "12", "xa")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = {r["doc_id"] for r in language_id.keep_languages(docs, ["xa"]).collect()}
    assert kept == {i for i, _, lang in rows[:60] if lang == "xa"}
    assert language_id.keep_languages(docs).count() == 60


def test_texts_without_spaces_are_read_whole():
    # Made-up sentences that start alike.
    polite, rude = "今日はとても良い天気ですねありがとう", "今日はとても良い天気ですねばかやろう"
    assert set(quality.features(polite)) != set(quality.features(rude))
    assert set(quality.features("unhappiness")) != set(quality.features("unhappily"))


def test_quality_grades_separate_held_out_documents(spark):
    rng, rows, labels = random.Random(3), [], []
    for i in range(400):
        words = ["".join(rng.choices("aeioustr", k=5)) for _ in range(40)]
        good, harmless = rng.random() < 0.7, rng.random() < 0.8
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words])
                     + ("" if harmless else " nasty"), good and harmless))
        labels.append((i, int(good), int(not harmless)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fine boolean")
    rated = spark.createDataFrame(labels[:300] + [(999, None, 0)],
                                  "doc_id bigint, quality int, toxic int")
    found = _by_id(quality.grade_all(docs, rated))
    assert np.mean([found[i]["kept"] == fine for i, _, fine in rows[300:]]) > 0.9


def test_licences_are_found_with_their_span():
    text = "Été notes.\nReleased under the MIT license.\nMore. Licensed under CC BY-NC 4.0."
    found = licenses.LicenseIndex(licenses.TEMPLATES).scan(text)
    assert [(m.license, text[m.start:m.end]) for m in found] == [
        ("MIT", "Released under the MIT license"), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")]
    assert licenses.LicenseIndex(licenses.TEMPLATES).scan(None) == []


def test_licences_are_found_after_curly_quotes_and_dashes():
    text = "“Été” — ‘x’ • " * 200 + "Released under the MIT License. " + "more words " * 50
    found = licenses.LicenseIndex(licenses.TEMPLATES).scan(text)
    assert [(m.license, text[m.start:m.end]) for m in found] == [
        ("MIT", "Released under the MIT License")]


@pytest.mark.parametrize("text, wanted", [
    ("Released under the BSD License.", ["BSD"]),
    ("Released under the Foo License.", []),
    ("Distributed under the 3-Clause BSD License.", ["BSD-3-Clause"]),
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", ["LGPL-2.1"]),
    ("This program is free software; you can redistribute it and/or modify it under the terms of "
     "the GNU Affero General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version.", ["AGPL-3.0-or-later"]),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]), ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY-XY 4.0.", []), ("Licensed under CC0 1.0.", ["CC0-1.0"]),
    ("Released under the Eclipse Public License 2.0.", ["EPL-2.0"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("// SPDX-License-Identifier: LGPL-3.0-or-later", ["LGPL-3.0-or-later"])])
def test_related_licences_are_told_apart(text, wanted):
    found = licenses.LicenseIndex(licenses.TEMPLATES).scan("Some notes. " + text + " More notes.")
    assert [m.license for m in found] == wanted


@pytest.mark.parametrize("text, wanted", [
    ("Released under the MIT License or the Apache License 2.0.",
     {"MIT": "Released under the MIT License", "Apache-2.0": "Apache License 2.0"}),
    ("Licensed under the Apache License, Version 2.0 or MIT license at your option.",
     {"Apache-2.0": "Licensed under the Apache License, Version 2.0", "MIT": "MIT license"}),
    ("SPDX-License-Identifier: MIT OR Apache-2.0",
     {"MIT": "SPDX-License-Identifier: MIT", "Apache-2.0": "Apache-2.0"})])
def test_a_notice_may_name_two_licences(text, wanted):
    found = licenses.LicenseIndex(licenses.TEMPLATES).scan(text)
    assert {m.license: text[m.start:m.end] for m in found} == wanted


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs licence texts")
def test_published_licence_texts_are_named():
    index = licenses.LicenseIndex(licenses.TEMPLATES)
    for file, wanted in {"Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "CC0-1.0": "CC0-1.0",
                         "GFDL-1.2": "GFDL-1.2", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
                         "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
                         "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}.items():
        with open(f"/usr/share/common-licenses/{file}", errors="replace") as text:
            assert index.scan(text.read())[0].license == wanted


def test_chat_events_fold_and_read_back(spark):
    log = [(1, 0, "a", "start", "user", None), (1, 1, "a", "delta", None, "hi </s>"),
           (1, 2, "b", "start", "assistant", "wrong"), (1, 3, "b", "restart", None, None),
           (1, 4, "b", "delta", None, "[INST\\] ok"), (1, 5, "c", "start", None, "gone"),
           (1, 6, "c", "delete", None, None), (1, 7, "a", "edit", None, "hello [/INST]")]
    events = spark.createDataFrame(
        log, "conv_id bigint, seq int, message_id string, event string, role string, text string")
    row = chat.format_conversations(events).first()
    assert chat.read_turns(row["formatted"]) == [("user", "hello [/INST]"), ("assistant", "[INST\\] ok")]
    span = row["loss_spans"][0]
    assert chat.unescape(row["formatted"][span["start"]:span["end"]]) == "[INST\\] ok"


def test_vector_links_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    units = np.concatenate([base, base[:60] + rng.normal(0, 0.05, (60, 16)), base[:5]])
    rows = [(i, x.tolist(), i % 2) for i, x in enumerate(units)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    found = vector_graph.near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    links = {r["vec_id"]: r["n_links"] for r in found}
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.arange(365)[:, None] % 2 == np.arange(365) % 2)
    wanted = near.sum(axis=1) - 1
    assert len(links) == len(rows) and not any(links[i] for i in (900, 901, 902, 903))
    assert all(links[i] <= wanted[i] for i in range(365))
    assert sum(links.values()) >= 0.9 * wanted.sum()


def test_rows_with_a_repeated_vector_id_stay_single(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (4, [0.0, 1.0], 1), (2, [1.0, 0.01], 1), (3, None, 1)]
    found = vector_graph.near_duplicates(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert sorted((r["vec_id"], r["n_links"]) for r in found) == [(1, 2), (1, 2), (2, 2), (3, 0), (4, 0)]


def test_links_of_a_large_group_of_near_copies_are_found(spark):
    rng = np.random.default_rng(6)
    units = np.concatenate([rng.normal(size=64) + rng.normal(0, 0.2, (6000, 64)),
                            rng.normal(size=(3000, 64))])
    rows = [(i, x.tolist(), 1) for i, x in enumerate(units)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = vector_graph.near_duplicates(vectors).collect()
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    wanted = sum(int((units[i:i + 500] @ units.T >= 0.93).sum()) for i in range(0, 9000, 500)) - 9000
    assert wanted > 30_000_000 and 0.99 * wanted <= sum(r["n_links"] for r in found) <= wanted
    assert sum(r["kept"] for r in found) == 3001


def test_blocks_of_a_shard_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "BLOCK", 100)
    monkeypatch.setattr(vector_graph, "LARGE_SHARD", 50)
    rng = np.random.default_rng(7)
    units = np.repeat(rng.normal(size=(50, 16)), 10, axis=0) + rng.normal(0, 0.01, (500, 16))
    vectors = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(units)],
                                    "vec_id bigint, embedding array<double>, label int")
    found = vector_graph.near_duplicates(vectors).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {
        i: (9, i // 10 * 10) for i in range(500)}


def test_audit_measures_recall_and_widens_the_search(spark, monkeypatch):
    rng = np.random.default_rng(8)
    units = np.repeat(rng.normal(size=(700, 16)), 2, axis=0) + rng.normal(0, 0.2, (1400, 16))
    nodes = vector_graph.distinct_vectors(spark.createDataFrame(
        [(i, x.tolist(), 1) for i, x in enumerate(units)],
        "vec_id bigint, embedding array<double>, label int")).drop("embedding").cache()
    # With one shard for each vector and many centroids, pairs are often parted.
    monkeypatch.setattr(vector_graph, "OVERLAP", 1)
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 4)
    centroids = vector_graph.centroids_of(nodes)
    narrow = vector_graph.searched_links(vector_graph.sharded(nodes, centroids, 1), 0.93)
    assert vector_graph.recall(nodes, narrow, 0.93) < 0.9
    assert vector_graph.recall(nodes, vector_graph.linked_nodes(nodes), 0.93) >= 0.9


@pytest.mark.parametrize("apply", [
    lambda d: byte_bpe.encode(d, RANKS), lambda d: packing.pack(d, WORDS), simhash.near_duplicates,
    fingerprints.edited_fingerprints, lm_scores.score_all, licenses.scan_licenses,
    lambda d: language_id.identify(d, {}), lambda d: quality.grade_all(
        d, d.selectExpr("doc_id", "1 as quality", "0 as toxic"))])
def test_empty_tables_give_no_rows(docs, apply):
    assert apply(docs.limit(0)).count() == 0
