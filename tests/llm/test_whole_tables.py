"""The corpus queries over whole made-up tables against plain Python, and the pipeline stage by stage."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from postline.llm import queries, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def corpus(spark, words, tmp_path_factory):
    """Made-up documents: texts with edited copies of each, and rows without text, words or language."""
    texts = []
    for _ in range(12):
        first = words(70)
        texts.append(first)
        for changed in (1, 3, 6):
            copy = [*first]
            for i in range(changed):
                copy[i * 11 + 2] = words(1)[0].upper()
            texts.append(copy)
    rows = [(i * 3, " ".join(t), "en" if i % 2 else "de", f"s{i % 3}", 9) for i, t in enumerate(texts)]
    rows += [(1001, None, None, None, None), (1002, "", "en", "s1", 0), (1003, " \t", None, "s1", 2), (1004, "Two words", "en", "s1", 9)]
    rows += [(1005, "two WORDS", None, "s2", 9), (1006, "12 34 !", "de", "s2", 7)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_near_duplicates_equal_all_pairs(spark, corpus):
    folder, rows = corpus
    sets = {}
    for doc_id, text, *_ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(own[i : i + 4]) for i in range(max(len(own) - 3, 1))} if own else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
        if all(smallest[smallest[i]] == smallest[i] for i in smallest):
            break
    found = queries.near_duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == sorted((i, len(s), smallest[i], smallest[i] == i) for i, s in sets.items())


def test_folds_of_learnt_and_held_out_documents(spark, corpus):
    folder, rows = corpus
    scored = {r.doc_id: r for r in queries.text_probabilities(spark, folder).collect()}
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()), None] for r in rows}
    learnt = [t for i, own in tokens.items() if fold(i) != 1 for t in own]
    counts = {t: learnt.count(t) for t in set(learnt)}
    for i, own in tokens.items():
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (len(learnt) + 0.5 * (len(counts) + 1))) for t in own)
        found = scored[i]
        assert (found.held_out, found.n_tokens, found.train_tokens) == (fold(i) == 1, len(own), len(learnt))
        assert found.n_known == sum(t in counts for t in own) and found.base_score == pytest.approx(base)
    told = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in told.items()} == {r[0]: fold(r[0]) == 0 for r in rows}
    assert {i for i, r in told.items() if r.lang_pred == "und"} == {1001, 1002, 1003, 1006}
    assert {r.lang_pred for r in told.values()} <= {"de", "en", "und"}


def test_nearest_embeddings_equal_all_products(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(0, 0.4, (150, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(160, None), (180, [float("nan")] * 8), (200, [None, *[1.0] * 7])]
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(vectors.astype(np.float64) * 64).astype(np.int64)
    expected = []
    for q in range(0, 150, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:20]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, str(tmp_path)).collect())) == expected


def test_search_skips_blocks_that_cannot_matter(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 16)
    turns, best = [], vector_search._best
    monkeypatch.setattr(vector_search, "_best", lambda *a: turns.append(1) or best(*a))
    source = np.random.default_rng(4)
    centres = source.integers(-60, 60, (40, 6))
    vectors = centres[np.arange(640) // 16] + source.integers(-2, 3, (640, 6))
    ids = np.arange(640)
    rows, places, scores = vector_search.search_range(ids[:5], vectors[:5], ids, vectors, 5)
    for q in range(5):
        products = vectors @ vectors[q]
        expected = [i for i in np.lexsort((ids, -products)) if i != q][:5]
        assert sorted(places[rows == q]) == sorted(expected)
    assert len(turns) < 20  # of 40 blocks


def test_each_stage_takes_odd_rows_and_empty_tables(spark, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            done = stage(spark, docs, "")
            assert done.columns == docs.columns, name
            assert {r.doc_id for r in done.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
        ids = corpus_pipeline.STAGES[-1][1](spark, docs, "")
        assert ids.count() == docs.count() and ids.where("n_tokens < 1").count() == 0


def test_pipeline_keeps_one_clean_copy_without_personal_values(spark, words, tmp_path):
    # The card number is made up; it passes its checksum.
    prose = lambda: " ".join(words(90))
    kept = [prose() for _ in range(20)]
    rows = [(i, t + " card 4111 1111 1111 1111 today", "en", "web", 1) for i, t in enumerate(kept)]
    rows += [(100 + i, t + " card 4111 1111 1111 1111 now", "en", "web", 1) for i, t in enumerate(kept)]
    rows += [(200, "too short", "en", "web", 9), (201, None, None, None, None)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    clean = docs.collect()
    assert sorted(r.doc_id for r in clean) == list(range(20))
    assert not any("4111" in r.text for r in clean) and all(r.n_chars == len(r.text) for r in clean)
    # Mixing draws how often each document is repeated, so some are left out and others come twice.
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert done and {r.doc_id for r in done} <= set(range(20))
    assert all(r.n_tokens == len(r.ids) > 90 for r in done)
