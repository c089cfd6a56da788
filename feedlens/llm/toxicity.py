"""Toxicity scores that see through disguised spelling.

Words written with digits and signs for letters, drawn-out letters or spaced
letters are restored by a noisy-channel decoder: every sign may stand for
several letters, every gap between spaced letters may part words or not, and
the Viterbi path under a character language model of the corpus decides. The
restored words then meet a lexicon learned from labels.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import byte_column, row_chunks, stored

# What signs can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c"}
# Letters of the language model: 0 for what is between words, a to z, 27 for letters beyond ASCII.
_LETTERS = np.zeros(256, np.int64)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(1, 27)
_LETTERS[128:] = 27
_SIZE = 28
# As how many sightings of three letters the chances after the last two count.
BACKOFF = 5.0
_SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){2,}\S(?!\S)")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
# What parts words within a token; the other lookalikes stand within words more often than between them.
_BETWEEN = re.compile(r"(?:[^\w$@€]|_)+")
_EDGES = ".,;:?\"')]}*_-"
# Entries in a task's cache before it starts anew, and the longest token it holds.
CACHE_ENTRIES, CACHED_LENGTH = 500_000, 64


def character_model(docs: DataFrame) -> np.ndarray:
    """Log chances of each letter after any three, from all texts of `docs`.

    Where three letters were seen seldom, the chances after the last two count more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**4, np.int64)
        for batch in batches:
            data, bounds = byte_column(batch.column(0))
            for first, last in row_chunks(bounds):
                x = _LETTERS[data[bounds[first] : bounds[last]]]
                total += np.bincount(((x[:-3] * _SIZE + x[1:-2]) * _SIZE + x[2:-1]) * _SIZE + x[3:], minlength=_SIZE**4)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    found = docs.select(F.col("text").cast("binary")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_SIZE**4)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape((_SIZE,) * 4)
    after_two = counts.sum(axis=0) + 0.1
    after_two /= after_two.sum(axis=2, keepdims=True)
    return np.log((counts + BACKOFF * after_two) / (counts.sum(axis=3, keepdims=True) + BACKOFF))


class Restorer:
    """Turns a text into its words, disguised ones restored; remembers the words it has seen."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.seen: dict[str, list[str]] = {}

    def decode(self, signs: str, spaced: bool = False) -> str:
        """The likeliest text behind disguised signs: a path through the letters that each run of signs can mean.

        If the signs were `spaced`, words may end after each of them.
        """
        paths: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}  # cost, and the text as (text before, last letters)
        for sign, run in groupby(signs):
            n = len(list(run))
            letters = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
            copies = (1,) if n == 1 else (1, 2)
            options = [c * k for c in letters for k in copies] or [""]
            if n == 2 and sign.isalpha():
                options = [sign * 2]
            if spaced:
                options += [f"{c} {c}" for c in letters if n > 1]
                options += [f"{o} " for o in options]
            new: dict[tuple[int, int, int], tuple[float, tuple]] = {}
            for context, (cost, text) in paths.items():
                for option in options:
                    (x, y, z), c = context, cost
                    for letter in option:
                        code = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                        c -= self.model[x][y][z][code]
                        x, y, z = y, z, code
                    if (x, y, z) not in new or c < new[x, y, z][0]:
                        new[x, y, z] = c, (text, option)
            paths = new
        text = min(((cost - self.model[x][y][z][0], text) for (x, y, z), (cost, text) in paths.items()), key=itemgetter(0))[1]
        options = []
        while text:
            text, option = text
            options.append(option)
        return "".join(reversed(options))

    def restore_word(self, word: str) -> str:
        if not any(map(str.isalpha, word)):
            return ""
        signs = word if word.isalpha() else "".join(c for c in word if c.isalpha() or c in LOOKALIKES)
        return signs if signs.isalpha() and not _DRAWN_OUT.search(signs) else self.decode(word)

    def restore(self, token: str) -> list[str]:
        """The word behind a token, and those between its punctuation marks if it has some inside."""
        word = token.lstrip(_EDGES).rstrip(_EDGES + "!")
        if word.isalpha():
            return [self.restore_word(word)]
        parts = [w for w in map(self.restore_word, _BETWEEN.split(word)) if w]
        return list(dict.fromkeys([self.restore_word(word), *parts]))

    def restore_spaced(self, run: str) -> list[str]:
        """The words behind a run of single signs: all of it as one word, and those that the decoder parts."""
        signs = "".join(run.split())
        return list(dict.fromkeys([self.restore_word(signs), *self.decode(signs, spaced=True).split()]))

    def words(self, text: str | None) -> list[str]:
        """All words of a text in order, lower-cased and restored; tokens without letters give empty words."""
        text = (text or "").lower()
        tokens = text.split()
        if sum(map((1).__eq__, map(len, tokens))) > 2:
            tokens += _SPACED.findall(text)
        if len(self.seen) > CACHE_ENTRIES:
            self.seen = {}
        new = {t: self.restore_spaced(t) if " " in t or "\t" in t else self.restore(t) for t in set(tokens).difference(self.seen)}
        self.seen.update(new)
        words = list(chain.from_iterable(map(self.seen.__getitem__, tokens)))
        for token in new:
            if len(token) > CACHED_LENGTH:
                del self.seen[token]
        return words


@dataclass(frozen=True)
class Lexicon:
    """Words that mark a text, and how their sum, their density and the text's length decide."""

    weights: dict[str, float]
    factors: tuple[float, float, float] = (1.0, 0.0, 0.0)
    bias: float = 0.0

    def evidence(self, words: list[str]) -> tuple[float, float, float]:
        total = sum(self.weights[w] for w in set(words) & self.weights.keys())
        return total, total / math.sqrt(1 + len(words)), math.log1p(len(words))

    def score(self, words: list[str]) -> float:
        total = self.bias + sum(f * x for f, x in zip(self.factors, self.evidence(words), strict=True))
        return 1 / (1 + math.exp(-max(min(total, 50.0), -50.0)))


def learn_lexicon(learners: DataFrame, model: np.ndarray, least_uses: int = 5, most_words: int = 10_000) -> Lexicon:
    """Words that mark texts labelled 1, from rows of (text, label).

    A word's evidence is the number of different words that it follows where
    texts of either label first use it, so a passage copied many times counts
    once, and so does a text that repeats itself. Words need
    `least_uses` such uses in texts labelled 1 and clearly more than their
    share; at most the `most_words` strongest are kept.
    """
    shared = learners.sparkSession.sparkContext.broadcast(model)

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(shared.value)
        for batch in batches:
            found = set()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                words = restorer.words(text)
                first = dict(zip(reversed(words), reversed(["", *words[:-1]]), strict=True))
                found.update((label, word, before) for word, before in first.items() if word)
            yield pd.DataFrame(list(found), columns=["label", "word", "before"])

    totals = dict(learners.groupBy("label").count().collect())
    bad, good = totals.get(1, 0), totals.get(0, 0)
    pairs = learners.select("text", "label").mapInPandas(uses, "label int, word string, before string").distinct()
    counted = pairs.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    strong = counted.where(F.col("bad") >= least_uses).withColumn("weight", weight).where("weight > 3")
    rows = strong.orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "word").limit(most_words).select("word", "weight").collect()
    lexicon = Lexicon(dict(map(tuple, rows)), bias=math.log((bad + 0.5) / (good + 0.5)))
    if not (rows and bad and good):
        return lexicon

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        restorer = Restorer(shared.value)
        return texts.map(lambda t: list(lexicon.evidence(restorer.words(t))))

    measured = stored(learners.select(F.col("label").cast("double").alias("label"), evidence("text").alias("evidence")), "toxicity_evidence")
    fitted = LogisticRegression(regParam=0.001).fit(measured.select("label", array_to_vector("evidence").alias("features")))
    return replace(lexicon, factors=tuple(map(float, fitted.coefficients)), bias=float(fitted.intercept))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", label: str = "toxic", max_rows: int = 20_000) -> DataFrame:
    """Each document's id with `score`, the chance that its label is 1, from the restored words of its whole text.

    The language model counts the letters of all documents. The lexicon is
    learned from the labelled rows that `learn_from` picks, a fixed random
    `max_rows` of them if there are more. Null and empty texts get the score
    of a text without marked words.
    """
    model = character_model(docs)
    known = labels.where(learn_from).where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("known"), F.col(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("known"), "known").limit(max_rows)
    learners = docs.select(F.col(id_column).alias("id"), "text").join(F.broadcast(known), F.col("id") == F.col("known"))
    shared = docs.sparkSession.sparkContext.broadcast((model, learn_lexicon(learners, model)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, lexicon = shared.value
        restorer = Restorer(model)
        for texts in batches:
            yield pd.Series([lexicon.score(restorer.words(t)) for t in texts], dtype="float64")

    return docs.select(id_column, score.asNondeterministic()("text").alias("score"))
