"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample. The language whose sample needs the fewest phrases, each
weighted by the bits it takes to point into that sample, is the text's. A suffix
automaton of the sample finds the phrases one character at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnflow.llm.common import text_slices
from turnflow.session import ship_package

#: Characters parsed as one piece. Pieces are parsed side by side; a cut adds a phrase at most.
PIECE = 512
#: Letter numbers: 0 fills up a piece, 1 is anything between words, 2 a letter no sample has.
FILL, BREAK, UNKNOWN = 0, 1, 2
#: Letters with a number of their own; all others are spelled with two further numbers.
SINGLE = 61


def suffix_automaton(text: list[int], letters: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``text``, a row for each state; -1 where there is none."""
    following, link, longest = [{}], [-1], [0]
    last = 0
    for letter in text:
        new = len(following)
        following.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in following[at]:
            following[at][letter] = new
            at = link[at]
        if at >= 0:
            target = following[at][letter]
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                split = len(following)
                following.append(dict(following[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = link[new] = split
                while at >= 0 and following[at].get(letter) == target:
                    following[at][letter] = split
                    at = link[at]
        last = new
    table = np.full((len(following), letters), -1, np.int64)
    for state, own in enumerate(following):
        table[state, list(own)] = list(own.values())
    return table


def phrase_table(text: list[int], letters: int) -> np.ndarray:
    """The parse as one flat table: at state + letter stands 2 * next state, plus 1 if a new phrase begins.

    States are counted in steps of ``letters``. State 0 is the start.
    """
    table = suffix_automaton(text, letters)
    begins = table < 0
    table = np.where(begins, np.maximum(table[0], 0), table) * letters * 2 + begins
    table[0] |= 1  # whatever leaves the start begins a phrase
    table[:, FILL] = np.arange(len(table)) * letters * 2
    return table.astype(np.int32).ravel()


@dataclass
class LanguageModel:
    names: list[str]
    letters: np.ndarray  # for each code point one number, or two: the second one stands above it
    tables: list[np.ndarray]
    bits: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for null and for texts without a letter."""
        names, scores = [], []
        texts = pc.fill_null(texts, "")
        for a, b in text_slices(texts):
            cost, known = self._costs(texts[a:b])
            best = cost.argmin(axis=1)
            ranked = np.sort(np.hstack([cost, np.full((len(cost), 1), np.inf)]), axis=1)
            names += [self.names[i] if k else "und" for i, k in zip(best.tolist(), known.tolist())]
            scores.append(np.where(known, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0))
        return names, np.concatenate([np.empty(0), *scores])

    def _costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each text, and which texts have letters."""
        points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts.to_pylist()]
        sizes = np.array([len(p) for p in points])
        coded, times = spelled(self.letters[np.concatenate(points)])
        text = np.repeat(np.repeat(np.arange(len(points)), sizes), times)
        keep = np.ones(len(coded), bool)  # one break between words, however long
        keep[1:] = (coded[1:] != BREAK) | (coded[:-1] != BREAK) | (text[1:] != text[:-1])
        coded, text = coded[keep], text[keep]
        known = np.bincount(text, coded != BREAK, len(points)) > 0
        sizes = np.bincount(text, minlength=len(points))
        pieces = -(-sizes // PIECE)
        first = np.cumsum(pieces) - pieces
        within = np.arange(len(coded)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        lanes = np.zeros((PIECE, pieces.sum()), np.uint8)
        lanes[within % PIECE, first[text] + within // PIECE] = coded
        owner = np.repeat(np.arange(len(points)), pieces)
        cost = np.zeros((len(points), len(self.names)))
        for i, table in enumerate(self.tables):
            state, phrases = np.zeros(lanes.shape[1], np.int32), np.zeros(lanes.shape[1], np.int32)
            for letters in lanes:
                state = table[state + letters]
                phrases += state & 1
                state >>= 1
            cost[:, i] = np.bincount(owner, phrases, len(points)) * self.bits[i]
        return cost, known


def spelled(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter numbers with those of two parts written out, and how many each letter has."""
    double = letters > 255
    if not double.any():
        return letters.astype(np.uint8), np.ones(len(letters), np.int64)
    times = 1 + double
    out = np.repeat(letters & 255, times)
    out[np.cumsum(times)[double] - 1] = letters[double] >> 8
    return out.astype(np.uint8), times


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """Learn from texts by language. Without any, every text is ``und``."""
    names = sorted(samples) or ["und"]
    counts: dict[str, int] = {}
    for text in (t.lower() for texts in samples.values() for t in texts):
        for letter in set(text):
            if letter.isalpha():
                counts[letter] = counts.get(letter, 0) + text.count(letter)
    ranked = sorted(counts, key=lambda c: (-counts[c], c))
    rare = ranked[SINGLE:]
    parts = math.ceil(math.sqrt(len(rare)))  # with so many further numbers, two of them tell all rare letters apart
    if SINGLE + 3 + parts > 255:
        raise ValueError(f"{len(rare)} letters are too many to tell apart")
    letters = np.full(0x110000, BREAK, np.uint16)
    for point in range(0x110000):
        if chr(point).isalpha():
            letters[point] = UNKNOWN
    for i, letter in enumerate(ranked):
        first, second = divmod(i - SINGLE, max(parts, 1))
        number = i + 3 if i < SINGLE else SINGLE + 3 + first + (SINGLE + 3 + second << 8)
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                letters[ord(form)] = number
    texts = ["\n".join(samples.get(n, [])).encode("utf-32-le", "surrogatepass") for n in names]
    coded = []
    for text in texts:
        numbers = spelled(letters[np.frombuffer(text, np.uint32)])[0]
        again = np.append(False, (numbers[1:] == BREAK) & (numbers[:-1] == BREAK))
        coded.append(numbers[~again].tolist())
    return LanguageModel(names, letters, [phrase_table(c, min(len(ranked), SINGLE) + parts + 3) for c in coded],
                         np.array([np.log2(len(c) + 2) for c in coded]))


def train(docs: DataFrame, texts: int = 60, size: int = 500) -> LanguageModel:
    """Fit on pieces of ``texts`` texts of each language: ``size`` characters from anywhere in the text.

    Rows whose crc32(doc_id as text) mod 4 is 2 are held out. The sample is the
    same on every run.
    """
    ship_package(docs.sparkSession)
    start = F.pmod(F.xxhash64("text", "doc_id"), F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    usable = docs.filter("crc32(string(doc_id)) % 4 <> 2 AND lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "doc_id", F.substring("text", start, F.lit(size)).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    rows = usable.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= texts).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["nth"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return fit(samples)


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of each row of ``docs`` (doc_id, text); other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return identified(docs, train(docs)).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score")
