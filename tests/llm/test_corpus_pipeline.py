"""The corpus pipeline: each stage keeps what it should, and all of them together."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up documents: good ones in two languages, junk, near copies and odd rows."""
    rng, rows, labels = random.Random(8), [], []
    parts = {"en": ["tion", "the", "ing", "er"], "xx": ["ung", "sch", "ein", "ka"]}
    for i in range(400):
        lang = "xx" if i % 5 == 0 else "en"
        words = ["".join(rng.choices(parts[lang], k=3)) for _ in range(60)]
        good = i % 7 != 0
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), lang, "web", i))
        labels.append((i, int(good), 0))
    rows += [(1000 + i, rows[i][1], rows[i][2], "copy", 0) for i in range(1, 400, 10)]
    rows += [(2000, None, "en", None, None), (2001, "", None, "web", 0)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"
                          ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    return root


def test_stages_keep_good_single_documents_in_wanted_languages(spark, folder):
    docs = corpus_pipeline.documents(spark, folder)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() < docs.count()
        docs = kept
    wanted = {i for i in range(400) if i % 7 and i % 5}
    assert {r["doc_id"] for r in docs.collect()} == wanted
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == wanted
    sizes = Counter()
    for piece in pieces:
        sizes[piece["sequence_id"]] += piece["length"]
    assert max(sizes.values()) <= 2048


def test_an_empty_table_gives_no_sequences(spark, folder):
    docs = corpus_pipeline.documents(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
