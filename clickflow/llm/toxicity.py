"""Score texts for toxicity with a weighted lexicon that is learned from labelled texts.

Texts are folded first: case, letters that look like Latin ones, and digits that
stand for letters. An Aho-Corasick automaton then finds all lexicon terms in one
pass. A term is the start of a word, so inflected and compounded forms match.
Exception phrases, a term with the word before or after it that occurs in
harmless texts, excuse their match. The sum of weights and its ratio to the
number of words give the score through a logistic function.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import table
from clickflow.session import ship_package

#: Labelled texts of each class that the lexicon is learned from, at most; chosen by a hash of their ids.
SAMPLE_PER_CLASS = 4_000
#: Terms are the first letters of words: this few to this many.
SHORTEST, LONGEST = 4, 8
#: A term occurs in so many toxic texts, and its log odds are at least this.
LEAST_TEXTS, LEAST_WEIGHT = 3, 3.0
#: A term gets one more letter if so large a share of its toxic texts has the longer form.
SAME_TEXTS = 0.9
#: Terms in the lexicon, at most.
LEXICON_TERMS = 5_000
#: A phrase excuses a term if it occurs in so many harmless texts and in no toxic one.
EXCEPTION_TEXTS = 3

#: Letters and digits that are read as a Latin letter.
LOOKALIKES = {
    "a": "@4аα",
    "b": "8в",
    "c": "с",
    "e": "3еε",
    "g": "9",
    "h": "н",
    "i": "1іιı",
    "k": "кκ",
    "m": "м",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
_FOLD = str.maketrans({mark: letter for letter, marks in LOOKALIKES.items() for mark in marks})
_GAP = re.compile(r"[\W_]+")


def folded(text: str | None) -> str:
    """The words of ``text`` in their folded form, each between single spaces."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {_GAP.sub(' ', text.lower().translate(_FOLD)).strip()} "


@dataclass
class Lexicon:
    """Terms with weights, exception phrases with the place of their term, and the logistic function."""

    weights: dict[str, float]
    exceptions: dict[str, int] = field(default_factory=dict)
    coefficients: tuple[float, float, float] = (-4.0, 1.0, 100.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {term}", (len(term) - 1, weight))
        for phrase, start in self.exceptions.items():
            found.add_word(f" {phrase} ", (len(phrase) - start, None))
        if not len(found):
            found.add_word("\0", (0, 0.0))
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, text: str) -> dict[int, float]:
    """The weight of every term found in a folded text that no exception excuses, by place."""
    found: dict[int, float] = {}
    excused = set()
    for end, (back, weight) in automaton.iter(text):
        if weight is None:
            excused.add(end - back)
        else:
            found[end - back] = weight
    return {at: weight for at, weight in found.items() if at not in excused} if excused else found


def features(found: dict[int, float], text: str) -> tuple[float, float, float]:
    """Constant, damped sum of weights, and weight per word."""
    total = sum(found.values())
    return 1.0, math.log1p(total), total / (text.count(" ") + 10)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Coefficients by Newton's method with a small penalty on their squares."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (p - y) + 1e-2 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def learn(texts: DataFrame) -> Lexicon:
    """Learn a lexicon from ``text``, ``toxic`` (0 or 1) and ``part`` of a bounded number of rows.

    Rows of ``part`` 0 do not choose terms; the logistic function is fitted to
    them, so it sees how often terms occur by chance. Without any toxic or any harmless text nothing is learned and every score is low.
    Without a row of ``part`` 0 the function of a new :class:`Lexicon` stays.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
                words = set(folded(text).split())
                counts[toxic].update({w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)})
        # A term that this task has not seen in a toxic text still counts against it elsewhere.
        both = counts[0].keys() | counts[1].keys()
        yield pa.RecordBatch.from_pydict(
            {"term": list(both), "bad": [counts[1][t] for t in both], "good": [counts[0][t] for t in both]},
            pa.schema({"term": pa.string(), "bad": pa.int64(), "good": pa.int64()}),
        )

    ship_package(texts.sparkSession)
    choosing = texts.filter("part <> 0")
    sizes = dict(choosing.groupBy("toxic").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Lexicon({})
    odds = F.log((F.col("bad") + 0.5) / (bad + 1.0)) - F.log((F.col("good") + 0.5) / (good + 1.0))
    counted = (
        choosing.mapInArrow(terms, "term string, bad long, good long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .filter(F.col("bad") >= LEAST_TEXTS)
        .withColumn("weight", odds)
        .filter(F.col("weight") >= LEAST_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.col("bad")), "term")
        .limit(LEXICON_TERMS)
        .collect()
    )
    known = {row.term: row for row in counted}
    longer: dict[str, list[str]] = {}
    for term in known:
        longer.setdefault(term[:-1], []).append(term)
    weights: dict[str, float] = {}
    for term in sorted(known, key=len):
        # A longer term adds nothing where one of its own beginnings is in the lexicon.
        if any(term[:n] in weights for n in range(SHORTEST, len(term))):
            continue
        # More letters cost nothing as long as nearly all toxic texts with the term have them too.
        while more := max(longer.get(term, ()), key=lambda t: known[t].bad, default=None):
            if known[more].bad < SAME_TEXTS * known[term].bad:
                break
            term = more
        weights[term] = known[term].weight
    lexicon = Lexicon(weights)

    shape = pa.schema(
        {
            "toxic": pa.int32(),
            "x": pa.list_(pa.float64()),
            "phrases": pa.list_(pa.string()),
            "starts": pa.list_(pa.int32()),
        }
    )

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for text, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
                text = folded(text)
                found, phrases = hits(automaton, text), set()
                for at in found:
                    end = text.index(" ", at)
                    before, after = text.rfind(" ", 0, at - 1), text.find(" ", end + 1)
                    if before >= 0:
                        phrases.add((text[before + 1 : end], at - before - 1))
                    if after > 0:
                        phrases.add((text[at:after], 0))
                row = (toxic, list(features(found, text)), [p for p, _ in phrases], [s for _, s in phrases])
                yield pa.RecordBatch.from_pydict({f.name: [value] for f, value in zip(shape, row)}, shape)

    seen = texts.filter("part = 0").mapInArrow(contexts, "toxic int, x array<double>, phrases array<string>, starts array<int>").collect()
    phrases: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for row in seen:
        phrases[row.toxic].update(zip(row.phrases, row.starts))
    excused = {p: s for (p, s), n in phrases[0].items() if n >= EXCEPTION_TEXTS and not phrases[1][(p, s)]}
    if not seen:
        return Lexicon(weights)
    coefficients = _logistic(np.array([row.x for row in seen]), np.array([row.toxic for row in seen], float))
    return Lexicon(weights, excused, coefficients)


def sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``text``, ``toxic`` and ``part`` of at most ``per_class`` labelled texts of each class, chosen by a hash of ``doc_id``."""
    chosen = [
        labels.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for toxic in (0, 1)
    ]
    picked = chosen[0].union(chosen[1]).select("doc_id", F.col("toxic").cast("int").alias("toxic"), (F.crc32(F.concat(F.lit("part"), "doc_id")) % 3).alias("part"))
    # At most twice per_class ids: small enough for every executor whatever the size of the corpus.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic", "part")


def scorer(lexicon: Lexicon) -> Callable[[str | None], float]:
    """A function that gives the score of a text."""
    automaton, weights = lexicon.automaton(), lexicon.coefficients

    def judge(text: str | None) -> float:
        text = folded(text)
        margin = sum(w * x for w, x in zip(weights, features(hits(automaton, text), text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))

    return judge


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` between 0 and 1, and ``predicted``, 1 from a score of 0.5.

    Each row is scored by its whole text; null and empty texts get the score of
    a text without matches. Rows with the same id are scored each.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = scorer(lexicon)
        for batch in batches:
            scores = pa.array([judge(text) for text in batch.column("text").to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    ship_package(docs.sparkSession)
    found = docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    ship_package(docs.sparkSession)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = scorer(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([judge(t) < 0.5 for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)


def learned_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = table(spark, folder, "labels").filter(~held_out("doc_id"))
    return learn(sample(table(spark, folder, "documents"), labels).persist())


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning, to test on: one in five by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    scored = score(table(spark, folder, "documents"), learned_lexicon(spark, folder))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
