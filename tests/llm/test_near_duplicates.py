"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from postline.llm.components import components
from postline.llm.near_duplicates import BUCKETS, buckets, keep_one_of_each, near_duplicates


def shingles(text: str | None, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def groups_by_all_pairs(texts: dict, size: int) -> dict:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def check(spark, texts: dict, size: int = 5) -> None:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.id: r for r in near_duplicates(docs, size).collect()}
    assert {i: r.component_id for i, r in found.items()} == groups_by_all_pairs(texts, size)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingles(t, size)) for i, t in texts.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_cloud_of_edited_copies_and_texts_with_a_common_passage(spark, words):
    source = np.random.default_rng(3)
    base, passage = words(150), words(60)
    texts = {}
    for i in range(60):  # each copy has up to nine words changed, so some copies are alike and others aren't
        copy = list(base)
        for k in source.integers(0, len(base), source.integers(0, 10)):
            copy[k] = f"edit{i}x{k}"
        texts[i] = " ".join(copy)
    for i in range(60, 100):
        texts[i] = " ".join(passage + words(50))
    texts |= {100: None, 101: "", 102: "a b", 103: "A  b", 104: "a b c", 105: texts[3].upper()}
    check(spark, texts)


def test_odd_rows_keep_their_columns(spark, odd_documents):
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 5, 8, 9, 10}
    assert keep_one_of_each(odd_documents.limit(0)).count() == 0


def test_sketch_similarity_is_close_to_that_of_the_sets():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 3000, dtype=np.uint64))
    agree = (buckets(hashes[:2000]) == buckets(hashes[500:2500])).mean()
    assert abs(agree - 1500 / 2500) < 5 * (0.24 / BUCKETS) ** 0.5


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
