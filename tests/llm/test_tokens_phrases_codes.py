"""Byte-level tokens against the public library, phrases and vector codes against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postline.llm import byte_pairs, collocations, queries, vector_codes


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.PairEncoder(byte_pairs.read_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_equal_the_library(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SLICE_CHARS", 7)
    source = random.Random(5)
    bits = ["a", "the", " ", "  ", "\n", "\t", "'s", "'RE", "é", "日本", "12", "!", "\x1c", "\x85", " ", "😀", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(source.choices(bits, k=source.randint(0, 30)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids, text
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text
        some = [source.randrange(50_300) for _ in range(5)]  # may be cut characters or no ids at all
        assert encoder.decode(some) == library.decode(some, skip_special_tokens=False)


@pytest.mark.parametrize("size", [256, 257, 20_000])
def test_long_words(encoder, library, size):
    word = "".join(random.Random(size).choices("aabcdeéthing", k=size))
    assert encoder.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_token_round_trip_of_odd_documents(spark, odd_documents, library, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.byte_pair_round_trip(spark, str(tmp_path)).collect()}
    for row in odd_documents.collect():
        text = row.text or ""
        ids = library.encode(text, add_special_tokens=False).ids
        got = found.pop(row.doc_id)
        assert got.n_tokens == len(ids)
        assert got.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert not found


def plain_collocations(rows, min_count=10, k=2000):
    """The definition, word by word: ``(lang, rank, phrase, a, l, r, n, score)``."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        cuts = []
        for cut in range(1, len(words)):
            left, right = counts[lang, *words[:cut]], counts[lang, *words[cut:]]
            cuts.append((1_000_000 * a * a // (left * right), cut, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, words, a, left, right, totals[lang], score))
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    longer = [p for p in out if len(p[1]) == 3]
    out = [p for p in out if len(p[1]) == 3 or not any(q[0] == p[0] and inside(p[1], q[1]) and 100 * q[2] >= 50 * p[2] for q in longer)]
    found = []
    for lang in totals:
        own = sorted((p for p in out if p[0] == lang), key=lambda p: (-p[6], -p[2], " ".join(p[1]).encode()))
        found += [(lang, rank, " ".join(p[1]), *p[2:]) for rank, p in enumerate(own[:k], 1)]
    return found


@pytest.fixture(scope="module")
def phrase_rows():
    """Made-up texts of few words, so that phrases repeat, with every kind of border between them."""
    source = random.Random(3)
    words = ["new", "New", "york", "city", "of", "é", "日本", "a", "\x00", "x_y", "to", "be"]
    borders = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "\r\n", "\x0b", "!?", ";", ":"]
    text = lambda n: "".join(source.choice(words) + source.choice(borders) for _ in range(n))
    rows = [(source.choice(["en", "de", None]), text(source.randint(0, 60))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), ("fr", " \t\n"), ("en", "new york city " * 3000), ("es", "one word")] + [rows[0]] * 40


@pytest.mark.parametrize("shard_bytes, bucket_bytes", [(1 << 23, 1 << 23), (500, 3000)])
def test_collocations_equal_their_definition(spark, phrase_rows, tmp_path, monkeypatch, shard_bytes, bucket_bytes):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(collocations, "BUCKET_BYTES", bucket_bytes)
    docs = spark.createDataFrame([(i, t, g, 1, "p") for i, (g, t) in enumerate(phrase_rows)], "doc_id long, text string, lang string, n int, phrase string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.strongest_collocations(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(plain_collocations(phrase_rows))


def test_collocation_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    counts = [("en", "", 10 * big), ("en", "a", 2 * big + 1), ("en", "b", big + 7), ("en", "a b", big)]
    table = spark.createDataFrame(counts, "lang string, phrase string, f long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args: table)
    row = collocations.collocations(table).first()
    assert row.score == 1_000_000 * big * big // ((2 * big + 1) * (big + 7))


def test_longer_phrases(spark):
    texts = pa.array(["a b c d a b c d", "b c d"])
    sequence, vocabulary = collocations.word_sequence(texts)
    name = vocabulary.to_pylist()
    found = {" ".join(name[i - 1] for i in w): n for words, sizes in collocations.phrases(sequence, 5) for w, n in zip(words.tolist(), sizes.tolist())}
    assert found["b c d"] == 3 and found["a b c d"] == 2 and found["d a b c d"] == 1 and "d b" not in found


def test_ranking_in_parts_finds_the_first_of_all(spark):
    rows = [("en", f"p {i}", i * 7919 % 50, i % 3) for i in range(2000)]
    found = collocations.strongest(spark.createDataFrame(rows, "lang string, phrase string, score long, a long"), 30)
    expected = sorted(rows, key=lambda r: (-r[2], -r[3], r[1]))[:30]
    assert [r.phrase for r in found.orderBy("rank").collect()] == [r[1] for r in expected]


def test_no_phrases_in_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.strongest(collocations.collocations(docs), 5).count() == 0


def plain_codes(vectors, n_parts=4, n_entries=256, rounds=4):
    """Lloyd's method comparing all parts with all entries each time: codes, distances and codebooks."""
    parts = np.array(vectors, dtype=np.int64).reshape(len(vectors), n_parts, -1)
    books = parts[:n_entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        squares = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if turn < rounds:
            for p in range(n_parts):
                for e in np.unique(codes[:, p]):
                    own = parts[codes[:, p] == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    return codes, squares.min(axis=2), books


@pytest.mark.parametrize("largest, n", [(3, 900), (600, 900), (1 << 27, 300), (50, 20)])
def test_codes_equal_the_plain_method(spark, largest, n):
    source = np.random.default_rng(largest)
    vectors = source.integers(-largest, largest + 1, (n, 8)).tolist()
    vectors[n // 2 :: 7] = [vectors[0]] * len(vectors[n // 2 :: 7])
    table = spark.createDataFrame([(10 * i, v, "k") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, codes string")
    found, books = vector_codes.compress(table.repartition(3), n_entries=32, keep=("codes",))
    codes, distances, expected = plain_codes(vectors, n_entries=32)
    assert (books == expected).all()
    rows = sorted(found.collect())
    assert [r[0] for r in rows] == [10 * i for i in range(n)]
    assert [r[1] for r in rows] == codes.tolist()
    assert [r[2] for r in rows] == distances.tolist()


def test_embedding_codes_of_odd_vectors(spark, tmp_path):
    source = random.Random(2)
    rows = [(i, [source.uniform(-1, 1) for _ in range(8)], source.choice([1, 2, None])) for i in range(400)]
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    table = spark.createDataFrame(rows + [(1000 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, label int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = [[int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v] for _, v, _ in rows]
    codes, distances, books = plain_codes(vectors)
    errors = distances.sum(axis=1)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    found = sorted(tuple(r) for r in queries.embedding_codes(spark, str(tmp_path)).collect())
    label_error = lambda label: sum(int(e) for e, r in zip(errors, rows) if r[2] == label)
    expected = [
        (i, "".join(f"{c:02x}" for c in codes[i]), int(errors[i]), label_error(label), digest) for i, _, label in rows
    ]
    assert found == expected


def test_no_codes_without_vectors(spark):
    found, books = vector_codes.compress(spark.createDataFrame([(1, None)], "vec_id long, vector array<long>"))
    assert found.count() == 0 and books.size == 0
