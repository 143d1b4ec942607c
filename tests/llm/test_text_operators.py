"""Quality rules, pseudonyms, mixing, pieces, language and text scores against plain Python."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import subprocess
import sys
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postline.llm import host_quality, language_id, language_model, mixing, piece_tokenizer, pseudonyms

KEY = b"a key made up for tests"


def test_page_measures(spark, odd_documents):
    repeated = "a b c d\n\na b c d\nx a b c " + "é# " * 3
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(50, repeated)], "doc_id long, text string"))
    for row in docs.select("text", host_quality.measure("text").alias("m")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        runs = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row.m.n_words == len(words)
        assert row.m.word_chars == sum(map(len, words))
        assert row.m.n_repeat_words == len(covered)
        assert row.m.n_dup_lines == len(lines) - len(set(lines))


def test_a_lapse_counts_only_on_hosts_that_fail_often(spark, words):
    good = lambda: " ".join(words(80))
    lapse = lambda: good() + " ###" * 5
    rows = [("sound", good()) for _ in range(60)] + [("sound", lapse())]
    rows += [("poor", good()) for _ in range(10)] + [("poor", lapse()) for _ in range(30)] + [("poor", "short")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    kept = {r.doc_id for r in host_quality.keep_good(docs).collect()}
    assert kept == set(range(71))


def test_quality_rules_keep_columns(odd_documents):
    judged = host_quality.judge(odd_documents)
    assert judged.columns == [*odd_documents.columns, "quality_"]
    assert judged.count() == odd_documents.count()
    assert host_quality.keep_good(odd_documents.limit(0)).count() == 0


# Values made up for the test; none belongs to anyone.
@pytest.mark.parametrize(
    "text, pattern",
    [
        ("card 4111 1111 1111 1111.", r"card \d{4} \d{4} \d{4} \d{4}\."),
        ("call +1 (555) 555-0100", r"call \+1 \(\d{3}\) \d{3}-\d{4}"),
        ("born 1980-02-29", r"born (19|20)\d\d-[01]\d-[0-3]\d"),
        ("born 31.12.1999", r"born [0-3]\d\.[01]\d\.(19|20)\d\d"),
        ("mail Some.One@example.com", r"mail [A-Z][a-z]{3}\.[A-Z][a-z]{2}@[a-z]{7}\.[a-z]{3}"),
        ("from 192.0.2.44 on", r"from (\d{1,3}\.){3}\d{1,3} on"),
        ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
        ('token = "00ff00ff00ff"', r'token = "\d\d[a-f]{2}\d\d[a-f]{2}\d\d[a-f]{2}"'),
    ],
)
def test_pseudonyms_keep_the_format(text, pattern):
    new, found = pseudonyms.replace_values(text, KEY)
    assert found == 1 and new != text and re.fullmatch(pattern, new)
    assert pseudonyms.replace_values(text, KEY) == (new, 1)
    assert pseudonyms.replace_values(text, KEY[::-1])[0] != new
    assert pseudonyms.replace_values(new, KEY)[1] == 1  # still valid


# Made up for the test as well.
@pytest.mark.parametrize(
    "text, name",
    [
        ("write to мария@example.com now", "мария"),
        ("write to МАРИЯ@почта.рф now", "МАРИЯ"),
        ("jörg.müller@example.com", "jörg.müller"),
        ("jo\u0308rg@example.com", "jo\u0308rg"),
        ("password: hünter22x", "hünter22x"),
        ("田中太郎@example.com", "田中太郎"),
    ],
)
def test_no_name_stays_readable(text, name):
    new, found = pseudonyms.replace_values(text, KEY)
    assert found == 1 and len(new) == len(text) and pseudonyms.replace_values(text, KEY) == (new, 1)
    start = text.index(name)
    same = [c for c, d in zip(name, new[start:]) if c == d and c.isalnum()]
    assert len(same) <= len(name) // 2


def test_a_date_has_one_pseudonym_in_all_forms():
    def read(text):
        for form in ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"):
            try:
                return datetime.strptime(text, form)
            except ValueError:
                pass

    for forms in (["1999-12-31", "31.12.1999", "12/31/1999", "December 31, 1999", "31 December 1999"], ["2004-03-05", "05.03.2004", "5 March 2004"]):
        new = {read(pseudonyms.replace_values(form, KEY)[0]) for form in forms}
        assert len(new) == 1 and new != {read(forms[0])}


def test_the_key_is_in_no_event_log(tmp_path):
    """Spark writes settings and plans to its event log; a key from a file and a random one must not be among them."""
    key = "made-up-key-for-the-event-log-test"
    (tmp_path / "key").write_text(key)
    (tmp_path / "log").mkdir()
    job = f"""
import sys
from postline.llm import pseudonyms
from postline.session import build_session
log = {{"spark.eventLog.enabled": "true", "spark.eventLog.dir": "file:{tmp_path}/log", "spark.eventLog.compress": "false"}}
spark = build_session("local[1]", **log)
docs = spark.createDataFrame([("card 4111111111111111",)], "text string")
random_key = pseudonyms.session_key(spark)
assert random_key == pseudonyms.session_key(spark)
first = pseudonyms.pseudonymize(docs, random_key).first()
spark.conf.set("spark.postline.pseudonymKeyFile", "{tmp_path}/key")
assert pseudonyms.session_key(spark) == b"{key}"
assert pseudonyms.pseudonymize(docs, pseudonyms.session_key(spark)).first() != first
spark.stop()
print(random_key.hex())
"""
    done = subprocess.run([sys.executable, "-c", job], capture_output=True, text=True, check=True, timeout=300)
    logged = b"".join(f.read_bytes() for f in (tmp_path / "log").rglob("*") if f.is_file())
    assert b"SparkListenerJobEnd" in logged
    assert key.encode() not in logged and done.stdout.split()[-1].encode() not in logged


def test_values_that_fail_their_check_stay():
    text = "4111 1111 1111 1112, 2021-02-30, 300.1.1.1, GB83 WEST 1234 5698 7654 32, 12:30, 3.14"
    assert pseudonyms.replace_values(text, KEY) == (text, 0)


def test_equal_cards_stay_linked_whatever_their_spacing():
    new = pseudonyms.replace_values("4111111111111111 4111-1111-1111-1111", KEY)[0].split(" ")
    assert new[0] == new[1].replace("-", "")


@pytest.mark.parametrize("size", [2, 10, 999, 1024])
def test_permutation(size):
    allowed = lambda v: v != 1
    assert {pseudonyms.permute(v, size, KEY, "t", allowed) for v in range(size) if v != 1} == set(range(size)) - {1}


def test_pseudonyms_keep_rows_and_columns(odd_documents):
    new = pseudonyms.pseudonymize(odd_documents, KEY)
    assert new.columns == odd_documents.columns
    assert new.orderBy("doc_id").collect() == odd_documents.orderBy("doc_id").collect()


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"), F.repeat(F.lit("x"), F.lit(20)).alias("text")
    )
    mixed = mixing.mix_sources(docs, {"big": 1.0, None: 1.0})
    count = dict(map(tuple, mixed.groupBy("source").count().collect()))
    assert abs(count["big"] - 15_000) < 600 and abs(count[None] - 15_000) < 900
    assert mixed.distinct().count() == mixed.count()
    # Poisson: the share of documents without a copy, at a mean of 5 / 9.
    gone = 27_000 - mixed.where("source = 'big'").select("doc_id").distinct().count()
    assert abs(gone / 27_000 - math.exp(-5 / 9)) < 0.02
    assert mixing.mix_sources(docs, {"big": 1.0, None: 1.0}).exceptAll(mixed).count() == 0


def test_mixing_odd_rows(odd_documents):
    mixed = mixing.mix_sources(odd_documents, flatten=1.0)
    assert mixed.columns == [*odd_documents.columns, "copy_"]
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    return piece_tokenizer.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_are_those_of_the_library(model):
    library, own = SentencePieceProcessor(model_proto=model), piece_tokenizer.PieceEncoder(model)
    source = random.Random(2)
    known = [p.replace(piece_tokenizer.SPACE, " ") for p in own.ids]
    texts = ["".join(source.choices(known, k=source.randint(1, 12))) for _ in range(3000)]
    texts += ["".join(source.choices("aehinorst  .,1\né", k=40)) for _ in range(3000)]
    texts += [None, "", " ", " " * 50 + "the", "▁ a▁b", "日本語 😀", "\x00", "ab" * 100_000, "<s> </s> <0x0A>"]
    ids, bounds = own.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_eos=True)


def test_pieces_round_trip(spark, odd_documents, model):
    rows = odd_documents.select("text", piece_tokenizer.encode("text", model).alias("ids")).select(
        "text", "ids", piece_tokenizer.decode("ids", model).alias("back"), piece_tokenizer.encode_and_decode("text", model).alias("both")
    )
    for row in rows.collect():
        assert row.back == (row.text or "") == row.both.text and row.ids == row.both.ids


def test_text_scores(spark, words):
    vocabulary = words(40)
    source = random.Random(4)
    texts = {i: " ".join(source.choices(vocabulary, k=source.randint(0, 30))) for i in range(300)} | {300: None, 301: "Never SEEN"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.id: r for r in language_model.score_texts(docs, F.col("doc_id") < 250, chunk_tokens=500).collect()}
    tokens = {i: [*(t or "").lower().split(), "</s>"] for i, t in texts.items()}
    count, pairs = collections.Counter(), collections.Counter()
    for i in range(250):
        count.update(tokens[i])
        pairs.update(zip(["<s>", *tokens[i]], tokens[i]))
    total, count["<s>"] = sum(count.values()), 250
    mixed, unknown = language_model.MIXED, language_model.UNKNOWN
    for i, own in tokens.items():
        score = base = 0.0
        for before, word in zip(["<s>", *own], own):
            single = (1 - unknown) * count[word] / total if count[word] else unknown
            score += math.log10((pairs[before, word] + mixed * single) / (count[before] + mixed))
            base += math.log10((count[word] + 0.5) / (total + 0.5 * len(count)))
        found = rows[i]
        assert (found.n_tokens, found.n_known, found.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert found.score == pytest.approx(score) and found.base_score == pytest.approx(base)


# Made-up languages with different syllables.
SYLLABLES = {"aa": ["ka", "ko", "ri", "ta"], "bb": ["sch", "ein", "ver", "ung"], "cc": ["ção", "que", "ter", "os"]}


def test_languages_of_held_out_and_mixed_texts(spark):
    source = random.Random(6)
    word = lambda language: "".join(source.choices(SYLLABLES[language], k=source.randint(1, 4)))
    text = lambda language, n: " ".join(word(language) for _ in range(n))
    learnt = language_id.train([(text(g, 60), g) for g in SYLLABLES for _ in range(40)])
    asked = [(text(g, 20), g) for g in SYLLABLES for _ in range(30)]
    asked += [(text("aa", 900) + " " + text("bb", 300), "aa"), (None, "und"), ("", "und"), ("12 ² !", "und")]
    docs = spark.createDataFrame(asked, "text string, lang string")
    rows = docs.select("lang", language_id.detected("text", learnt).alias("found")).collect()
    assert sum(r.lang == r.found.language for r in rows) >= len(rows) - 1
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert 0.7 < rows[-4].found.score < 0.8  # three quarters of its words


def test_language_spans_of_mixed_texts(spark, monkeypatch):
    source = random.Random(7)
    text = lambda language, n: " ".join("".join(source.choices(SYLLABLES[language], k=source.randint(2, 4))) for _ in range(n))
    learnt = language_id.train([(text(g, 60), g) for g in SYLLABLES for _ in range(40)])
    monkeypatch.setattr(language_id, "WORDS_AT_ONCE", 50)
    first, second = text("aa", 30), text("bb", 400)
    asked = [None, "", "12 ² !", f"1: {first} -- {second}.", second]
    docs = spark.createDataFrame(list(enumerate(asked)), "id int, text string")
    found = {r.id: [tuple(s) for s in r.spans] for r in docs.select("id", language_id.language_spans("text", learnt).alias("spans")).collect()}
    assert found[0] == found[1] == found[2] == []
    assert found[3] == [(3, 3 + len(first), "aa"), (7 + len(first), 7 + len(first) + len(second), "bb")]
    assert found[4] == [(0, len(second), "bb")]


def test_no_language_to_learn(spark, odd_documents):
    learnt = language_id.learn(odd_documents.limit(0), F.lit(True))
    assert {r[0] for r in odd_documents.select(language_id.detected("text", learnt)["language"]).collect()} == {"und"}


@pytest.mark.parametrize(
    "text, pattern",
    [
        # Made-up and sample values.
        ("ES91 2100 0418 4502 0005 1332 BIC", r"ES\d\d( \d{4}){5} BIC"),
        ("AT611904300234573201 NOW", r"AT\d{18} NOW"),
        ("born 3/7/1984", r"born \d{1,2}/\d{1,2}/\d{4}"),
        ("born 12-07-1984", r"born \d\d-\d\d-\d{4}"),
        ("born March 7, 1984", r"born [A-Z][a-z]+ \d{1,2}, \d{4}"),
        ("born 7th of mar 1984", r"born \d{1,2}(st|nd|rd|th) of [a-z]{3} \d{4}"),
    ],
)
def test_accounts_before_capitals_and_all_forms_of_dates(text, pattern):
    new, found = pseudonyms.replace_values(text, KEY)
    assert found == 1 and new != text and re.fullmatch(pattern, new)


def test_card_after_what_only_looks_like_an_account():
    assert pseudonyms.replace_values("ID12 4111 1111 1111 1111", KEY)[1] == 1
