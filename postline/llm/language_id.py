"""The language of each word of a text, and of the text, by a linear-chain conditional random field.

A word is a run of letters, lower-cased.  Its features are the word itself (a lexicon), its beginnings and endings, and
the letter pairs and triples inside.  Each feature has a weight per language, and each change of language from one word
to the next has one too; all are learnt together.  Forward and backward passes then give every word the probability of
each language, given all words around it, so a foreign word in a sentence is told from a change of language.

Training texts carry one language each.  To learn what changes look like, runs of words from different texts are strung
together.  The model learns from at most ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of their id.

A text's language is the one with the highest mean probability over its words.  Texts are read whole, in stretches of
``STRETCH`` words.  Null texts and those without a letter get ``und`` and score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

TEXTS_PER_LANGUAGE = 300
TRAINING_STRETCHES = 3000
TRAINING_WORDS = 48
ROUNDS = 40
LEAST_COUNT = 3
STRETCH = 256
WORDS_AT_ONCE = 300_000
WORDS_KEPT = 400_000
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    marked = f"^{word}$"
    n = len(marked)
    return (
        [marked, marked[:5], marked[-5:]]
        + [marked[i : i + 2] for i in range(n - 1)]
        + [marked[i : i + 3] for i in range(n - 2)]
    )


def posteriors(
    scores: np.ndarray, lengths: np.ndarray, changes: np.ndarray, count: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward passes over stretches of words.

    ``scores`` has a stretch per row, then its words, then languages; ``lengths`` fall from row to row.  Returns each
    word's language probabilities (0 past a stretch's end) and, with ``count``, the expected number of each change of
    language.
    """
    n, steps, languages = scores.shape
    weights = np.exp(scores - scores.max(axis=2, keepdims=True))
    links = np.exp(changes)
    ahead = np.zeros_like(weights)
    alive = np.searchsorted(-lengths, -np.arange(steps), side="left")  # stretches longer than each step
    ahead[:, 0] = weights[:, 0]
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        m = alive[t]
        now = (ahead[:m, t - 1] @ links) * weights[:m, t]
        ahead[:m, t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(changes)
    behind = np.ones((n, languages), dtype=weights.dtype)
    for t in range(steps - 1, 0, -1):
        m = alive[t]
        later = weights[:m, t] * behind[:m]
        if count:
            both = ahead[:m, t - 1, :, None] * links * later[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = later @ links.T
        ahead[:m, t] *= behind[:m]
        ahead[:m, t] /= ahead[:m, t].sum(axis=1, keepdims=True)
        behind[:m] = back / back.sum(axis=1, keepdims=True)
    ahead[:, 0] *= behind
    ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
    return ahead, expected


@dataclass
class LanguageModel:
    languages: list[str]
    rows: dict[str, int]
    weights: np.ndarray
    changes: np.ndarray
    words: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"words": {}, "scores": None}

    def score_words(self, words: list[str]) -> np.ndarray:
        """Each word's score per language."""
        found = [[r for r in map(self.rows.get, features(w)) if r is not None] for w in words]
        sizes = np.array([len(f) for f in found])
        flat = np.fromiter((r for f in found for r in f), np.int64, sizes.sum())
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.weights[flat], axis=0, dtype=np.float64)])
        ends = np.cumsum(sizes)
        return (sums[ends] - sums[ends - sizes]).astype(np.float32)

    def numbers(self, words: list[str]) -> np.ndarray:
        """Rows of ``scores`` for the words, which new ones are added to."""
        if self.scores is None or len(self.words) > WORDS_KEPT:
            self.words, self.scores = {}, np.zeros((0, len(self.languages)), np.float32)
        new = list(set(words).difference(self.words))
        if new:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
            self.scores = np.concatenate([self.scores, self.score_words(new)])
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def read(self, texts: list[str | None]) -> np.ndarray:
        """Each text's mean language probabilities; zeros for texts without letters."""
        out = np.zeros((len(texts), len(self.languages)))
        words, counts = [], []
        first = 0
        for i, text in enumerate(texts):
            own = WORD.findall(text.lower()) if text else []
            if own and not all(map(str.isalpha, own)):  # signs such as a raised 2 count as word characters
                own = [w for w in own if any(map(str.isalpha, w))]
            words += own
            counts.append(len(own))
            if len(words) >= WORDS_AT_ONCE or i == len(texts) - 1:
                out[first : i + 1] = self._means(words, np.array(counts))
                words, counts, first = [], [], i + 1
        return out

    def _stretches(self, words: list[str], counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The words of texts of ``counts`` words, some stretches at a time: the text of each stretch, the places of their words
        among all, which cells of a stretch hold a word, and the language probabilities of each cell."""
        numbers = self.numbers(words)
        ends = np.cumsum(counts)
        n_stretches = -(-counts // STRETCH)
        owner = np.repeat(np.arange(len(counts)), n_stretches)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(n_stretches) - n_stretches, n_stretches)
        starts = (ends - counts)[owner] + place * STRETCH
        lengths = np.minimum(ends[owner] - starts, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        for at in range(0, len(order), 512):
            rows = order[at : at + 512]
            inside = np.arange(lengths[rows[0]]) < lengths[rows, None]
            scores = np.zeros((*inside.shape, len(self.languages)), np.float32)
            where = (starts[rows, None] + np.arange(inside.shape[1]))[inside]
            scores[inside] = self.scores[numbers[where]]
            yield owner[rows], where, inside, posteriors(scores, lengths[rows], self.changes)[0]

    def _means(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(counts), len(self.languages)))
        for owner, _, _, found in self._stretches(words, counts):
            np.add.at(sums, owner, found.sum(axis=1))
        return sums / np.maximum(counts, 1)[:, None]

    def spans(self, texts: Iterable[str | None]) -> Iterator[list[tuple[int, int, str]]]:
        """For each text, where it is in one language: first character, the one after the last, and the language."""
        places, counts = [], []
        words: list[str] = []
        for text in texts:
            own = [m for m in WORD.finditer(text or "") if any(map(str.isalpha, m[0]))]
            words += [m[0].lower() for m in own]
            places.append([m.span() for m in own])
            counts.append(len(own))
            if len(words) >= WORDS_AT_ONCE:
                yield from self._joined(words, places, counts)
                words, places, counts = [], [], []
        yield from self._joined(words, places, counts)

    def _joined(self, words: list[str], places: list[list[tuple[int, int]]], counts: list[int]) -> Iterator[list[tuple[int, int, str]]]:
        best = np.zeros(len(words), np.int64)
        for _, where, inside, found in self._stretches(words, np.array(counts, dtype=np.int64)):
            best[where] = found.argmax(axis=2)[inside]
        labels = iter(best.tolist())
        for own in places:
            spans: list[tuple[int, int, str]] = []
            for (start, end), label in zip(own, labels):
                language = self.languages[label]
                if spans and spans[-1][2] == language:
                    start = spans.pop()[0]
                spans.append((start, end, language))
            yield spans


def train(texts: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Learn from pairs of a text and its language."""
    random = np.random.default_rng(seed)
    by_language: dict[str, list[list[str]]] = {}
    for text, language in texts:
        if words := WORD.findall(text.lower()):
            by_language.setdefault(language, []).append(words)
    languages = sorted(by_language)
    if not languages:
        return LanguageModel([UNKNOWN], {}, np.zeros((1, 1), np.float32), np.zeros((1, 1), np.float32))

    vocabulary: dict[str, int] = {}
    numbers = np.zeros((TRAINING_STRETCHES, TRAINING_WORDS), dtype=np.int64)
    truth = np.zeros_like(numbers)
    for i in range(TRAINING_STRETCHES):
        at = 0
        while at < TRAINING_WORDS:
            language = int(random.integers(len(languages)))
            pool = by_language[languages[language]]
            words = pool[int(random.integers(len(pool)))]
            start = int(random.integers(len(words)))
            run = words[start : start + min(int(random.geometric(1 / 20)), TRAINING_WORDS - at)]
            numbers[i, at : at + len(run)] = [vocabulary.setdefault(w, len(vocabulary)) for w in run]
            truth[i, at : at + len(run)] = language
            at += len(run)

    listed = [features(w) for w in vocabulary]
    common = [f for f, n in Counter(f for fs in listed for f in fs).items() if n >= LEAST_COUNT]
    model = LanguageModel(languages, {f: i for i, f in enumerate(common)}, np.zeros((len(common), len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32))
    of_word = np.array([(i, model.rows[f]) for i, fs in enumerate(listed) for f in fs if f in model.rows])
    word, row = of_word[:, 0], of_word[:, 1]
    right = np.eye(len(languages), dtype=np.float32)[truth]
    changed = np.zeros_like(model.changes)
    np.add.at(changed, (truth[:, :-1].ravel(), truth[:, 1:].ravel()), 1)
    lengths = np.full(TRAINING_STRETCHES, TRAINING_WORDS)
    squares = [np.full_like(model.weights, 1e-6), np.full_like(model.changes, 1e-6)]
    for _ in range(ROUNDS):
        scores = np.stack([np.bincount(word, model.weights[row, k], len(vocabulary)) for k in range(len(languages))], axis=1)
        found, expected = posteriors(scores[numbers].astype(np.float32), lengths, model.changes, count=True)
        missing = (right - found).reshape(-1, len(languages))
        per_word = [np.bincount(numbers.ravel(), missing[:, k], len(vocabulary)) for k in range(len(languages))]
        step = np.stack([np.bincount(row, g[word], len(common)) for g in per_word], axis=1) - 0.1 * model.weights
        for value, change, square in zip((model.weights, model.changes), (step, changed - expected), squares):
            square += change**2
            value += 0.3 * change / np.sqrt(square)
    return model


def learn(docs: DataFrame, training: Column, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """A model of the ``training`` documents that have a text and a language."""
    rows = docs.where(training & F.col(language).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    narrow = rows.select(F.col(id_column).alias("id"), F.col(language).alias("language"))
    chosen = narrow.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
    texts = rows.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(chosen, "id")
    return train([(r.text, r.language) for r in texts.orderBy("language", "place").select("text", "language").collect()])


def detected(text: Column | str, model: LanguageModel) -> Column:
    """A struct of the text's ``language`` and its ``score``, the mean probability of that language over all words."""

    @arrow_udf(T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())]))
    def detect(texts: pa.Array) -> pa.Array:
        means = np.concatenate([np.zeros((0, len(model.languages))), *(model.read(texts[i : i + 1000].to_pylist()) for i in range(0, len(texts), 1000))])
        best, score = means.argmax(axis=1), np.clip(means.max(axis=1), 0, 1)
        names = [model.languages[b] if s > 0 else UNKNOWN for b, s in zip(best, score)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=["language", "score"])

    return detect(text)


SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("language", T.StringType())])
)


def language_spans(text: Column | str, model: LanguageModel) -> Column:
    """The parts of a text that are in one language each, in order: ``start``, ``end`` (characters, from 0) and ``language``.

    A part goes from its first word to its last.  Null texts and those without a letter have none.
    """

    @arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("start", "end", "language"), s)) for s in spans] for spans in model.spans(t.as_py() for t in texts)]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())])))

    return find(text)
