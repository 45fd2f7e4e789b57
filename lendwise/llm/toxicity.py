"""Toxicity of texts after undoing leetspeak, spacing and repetition.

An obfuscated word is taken for a plain one sent through a noisy channel. Each of
its characters may stand for some letters or for none; a Viterbi search over that lattice
finds the letters that the channel and a character trigram model of the whole corpus
make most likely. A text's score adds up the evidence of the distinct words in the restored text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.batches import bound_batches
from lendwise.llm.labelled import labelled_sample

#: Labelled documents that word evidence is counted in, at most.
FIT_ROWS = 10_000
#: What a word needs to count, however rare it is: distinct contexts in toxic texts, and how
#: much likelier it must be there than in clean ones.
LEAST_CONTEXTS = 5
LEAST_RATIO = 8.0

#: Letters that a character of obfuscated text may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
SEPARATORS = " .-_*"

#: Costs, as negative logarithms: a symbol for a letter, a stray symbol, and a letter too many
#: where it stands twice and where it stands more often.
LOOKALIKE_COST, STRAY_COST, DOUBLE_COST, REPEAT_COST = 0.5, 9.0, 5.0, 0.3

#: Character classes of the language model: 0 anything else, 1-26 letters, 27 non-ASCII bytes.
CLASSES = 28
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27

_WORDS = re.compile(r"[^\W\d_]+")
#: Latin letters, with accents and without.
_LATIN = "a-zß-öø-ɏ"
#: What a disguised word may consist of.
_TOKEN = re.compile(rf"[{_LATIN}0-9@$!+|]+")
#: A number, sum of money or phone number is read as such, never as letters.
_NUMBER = re.compile(r"[$+|]?[0-9]+(?:[+|][0-9]+)*(?:[$+|]|!*)")
#: A look-alike beside a letter or another look-alike, or a letter twice in a row.
_DISGUISED = re.compile(rf"[0-9@$!+|][{_LATIN}0-9@$!+|]|[{_LATIN}][0-9@$!+|]|([{_LATIN}])\1")
#: Single characters with separators between each two.
_SPACED = re.compile(rf"(?<![^\W_])[{_LATIN}0-9@$!|+](?:[ .\-_*]+[{_LATIN}0-9@$!|+])+(?![^\W_])")
#: Spaced-out words up to this length must stand alone; longer ones may have others beside them.
ALONE = 3


def trigram_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of character-class trigrams over all texts, summed by task and then by trigram."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for value in batch.column("text"):
                if value.is_valid:
                    data = np.frombuffer(f" {value.as_py()} ".lower().encode("utf-8", "replace"), np.uint8)
                    for start in range(0, len(data), 1 << 20):
                        c = _CLASS[data[start:start + (1 << 20) + 2]]
                        total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:],
                                             minlength=CLASSES ** 3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    bound_batches(df.sparkSession)
    rows = (df.select(F.col(text).alias("text")).mapInArrow(run, "trigram bigint, n bigint")
            .groupBy("trigram").agg(F.sum("n").alias("n")).collect())  # at most CLASSES ** 3
    counts = np.zeros(CLASSES ** 3)
    for row in rows:
        counts[row.trigram] = row.n
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def _joined(letters: tuple | None) -> str:
    found = []
    while letters:
        letters, letter = letters
        found.append(letter)
    return "".join(reversed(found))


class Deobfuscator:
    """Finds the plain word behind an obfuscated one."""

    def __init__(self, counts: np.ndarray):
        single = counts.sum((0, 1)) + 1
        double = counts.sum(0) + 5 * single / single.sum()
        double /= double.sum(1, keepdims=True)
        triple = counts + 5 * double
        self._cost = -np.log(triple / triple.sum(2, keepdims=True))

    def __getstate__(self):
        return {"_cost": self._cost}  # without the cache

    @cached_property
    def restore(self):
        """``restore(text)``: the most likely letters of a text in lower case."""
        # The cache must not refer to this object: a task's memory is then free as soon as the task ends.
        return lru_cache(maxsize=200_000)(partial(self._restore, self._cost))

    @staticmethod
    def _options(text: str) -> Iterator[list[tuple[str, float]]]:
        """For each character the letters it may stand for, or none, with the cost of each."""
        for c, run in groupby(text):
            if c in SEPARATORS:
                continue
            length = min(len(list(run)), 3)  # three of a kind say as much as more
            options = [(c, 0.0)] if c.isalpha() else \
                [*((letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(c, "")), ("", STRAY_COST)]
            yield options
            for _ in range(length - 1):
                yield [*options, ("", REPEAT_COST if length > 2 else DOUBLE_COST)]

    @staticmethod
    def _restore(costs: np.ndarray, text: str) -> str:
        """Letters are kept as (letters before, letter), so a step costs the same however long the text is."""
        found: list[str] = []
        states: dict = {(0, 0): (0.0, None)}
        for options in Deobfuscator._options(text):
            after: dict = {}
            for (a, b), (cost, letters) in states.items():
                for letter, extra in options:
                    if letter and letter.isascii():
                        c = ord(letter) - 96
                        state, total = (b, c), cost + extra + costs[a, b, c]
                    elif letter:  # the language model counts its bytes
                        more = (len(letter.encode()) - 2) * costs[27, 27, 27]
                        state, total = (27, 27), cost + extra + costs[a, b, 27] + costs[b, 27, 27] + more
                    else:
                        state, total = (a, b), cost + extra
                    if state not in after or total < after[state][0]:
                        after[state] = total, (letters, letter) if letter else letters
            states = after
            if len(states) == 1:  # all readings agree so far
                (state, (cost, letters)), = states.items()
                found.append(_joined(letters))
                states = {state: (cost, None)}
        best = min((cost + costs[a, b, 0], _joined(letters)) for (a, b), (cost, letters) in states.items())
        return "".join(found) + best[1]

    def plain_forms(self, token: str) -> set[str]:
        """What a token may stand for if it is disguised; exclamation marks at its end may be letters or not."""
        return {self.restore(form) for form in {token, token.rstrip("!")}
                if _DISGUISED.search(form) and not _NUMBER.fullmatch(form)}

    def hidden_words(self, text: str) -> set[str]:
        """The restored words of the distinct disguised words of a text in lower case."""
        return set().union(*map(self.plain_forms, set(_TOKEN.findall(text))))

    def spaced_words(self, text: str) -> Iterator[str]:
        """Letters written one by one, restored and joined; neighbouring words may be among them."""
        return (self.restore(match[0]) for match in _SPACED.finditer(text) if any(map(str.isalpha, match[0])))


class ToxicityModel:
    """Evidence of single words, and the share of toxic texts before any word is seen."""

    def __init__(self, deobfuscator: Deobfuscator, prior: float, weights: dict[str, float]):
        self.deobfuscator, self.prior, self.weights = deobfuscator, prior, weights
        self._lengths = sorted({len(w) for w in weights if len(w) > ALONE})

    def score(self, text: str) -> float:
        """0 to 1, higher for texts likelier toxic."""
        text = text.lower()
        words = self.weights.keys() & _WORDS.findall(text)
        if self.weights:
            words |= self.weights.keys() & self.deobfuscator.hidden_words(text)
            for letters in self.deobfuscator.spaced_words(text):
                words |= self.weights.keys() & {letters, *(letters[i:i + n] for n in self._lengths
                                                           for i in range(len(letters) - n + 1))}
        return 1 / (1 + math.exp(-min(50.0, self.prior + sum(self.weights[w] for w in words))))


def _word_contexts(deobfuscator: Deobfuscator):
    """Each distinct word of a text, with a digest of what stands around its first place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                text, places = text.lower(), {}
                for match in _WORDS.finditer(text):
                    places.setdefault(match[0], match.span())
                tokens: dict = {}
                for match in _TOKEN.finditer(text):
                    tokens.setdefault(match[0], match.span())
                for token, span in tokens.items():
                    for word in deobfuscator.plain_forms(token):
                        places.setdefault(word, span)
                words = list(places)
                around = [text[max(0, a - 12):a] + "|" + text[b:b + 12] for a, b in places.values()]
                digests = [xxhash.xxh64_intdigest(c.encode()) >> 1 for c in around]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array(digests, pa.int64()),
                     pa.array([label] * len(words), pa.int32())], names=["word", "context", "label"])

    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                 max_rows: int = FIT_ROWS) -> ToxicityModel:
    """Character model from all ``documents``, word evidence from at most ``max_rows`` labelled ones.

    Held-out documents lend no labels. A word counts once per text and once per context, so copies of
    a text are no more evidence than one. Without examples of both classes no word has weight.
    """
    deobfuscator = Deobfuscator(trigram_counts(documents))
    sample = labelled_sample(documents, labels, label, max_rows).select("text", "label").persist()
    try:
        texts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
        toxic, clean = texts.get(1, 0), texts.get(0, 0)
        prior = math.log((toxic + 1) / (clean + 1))
        if not toxic or not clean:
            return ToxicityModel(deobfuscator, prior, {})
        contexts = sample.mapInArrow(_word_contexts(deobfuscator), "word string, context bigint, label int")
        weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
        words = (contexts.distinct().groupBy("word")
                 .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
                 .withColumn("weight", weight)
                 .where((F.col("toxic") >= LEAST_CONTEXTS) & (F.col("weight") >= math.log(LEAST_RATIO)))
                 .select("word", "weight"))  # at most the words of the sample
        return ToxicityModel(deobfuscator, prior, {r.word: r.weight for r in words.collect()})
    finally:
        sample.unpersist()


def toxicity_score(model: ToxicityModel, text: str = "text") -> F.Column:
    """Score of a text column, from 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return score(F.col(text))
