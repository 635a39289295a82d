"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares words by the letter triples they share in order, gaps
included; each letter that a triple spans costs a factor. An insult with letters
added, dropped or spaced out therefore stays close to itself. A Nyström map on
landmark words turns the kernel into a short vector for a linear machine, whose
weights fold back into one weight for each triple. Scoring a word needs only
that table, so the cost of a text doesn't depend on the number of landmarks.
Letters are told apart in any script: those that no landmark has match nothing.

Labels are those of whole texts. A toxic text's strongest word is taken as toxic,
found anew after each fit, unless clean texts commonly have it; a few that quote
an insult change little. Where no word explains the label, pairs of everyday words
may: their words are compared by the same kernel.
A text is as toxic as its strongest word or pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnflow.llm.common import text_slices
from turnflow.session import ship_package

DECAY = 0.6
#: Longest stretch of letters compared at once; longer words are read in overlapping windows.
SPAN, STEP = 16, 4
THRESHOLD = 0.3
#: Words and pairs can be toxic if at most this share of clean texts has them, and above this log ratio of
#: their shares in toxic and clean texts.
QUOTED, TELLING = 0.01, 1.0
#: Pairs are learned from this many toxic texts on, and no more of them than this.
PAIR_TEXTS, PAIRS = 5, 32
#: Stands for any letter that an insult does not have.
FOREIGN = "\ue000"


@dataclass
class Words:
    """The distinct words of some texts and, for each text, the words it has."""

    spelled: list[str]
    codes: np.ndarray
    offsets: np.ndarray


def read_words(texts: pa.Array) -> Words:
    """Lower-case words, letters only. Three or more single letters in a row are one word."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    coded = split.flatten().dictionary_encode()
    spelled = pc.replace_substring_regex(coded.dictionary, r"[^\pL]+", "").to_pylist()
    codes = coded.indices.to_numpy()
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    single = np.fromiter((len(w) == 1 for w in spelled), bool, len(spelled))[codes]
    run = single[:-2] & single[1:-1] & single[2:]
    if run.any():
        codes, done = codes.copy(), 0
        for at in np.flatnonzero(run).tolist():
            if at < done:
                continue
            done, stop = at, offsets[np.searchsorted(offsets, at, "right")]
            while done < stop and single[done]:
                done += 1
            if done - at > 2:
                spelled.append("".join(spelled[c] for c in codes[at:done].tolist()))
                codes[at] = len(spelled) - 1
    return Words(spelled, codes, offsets)


def windows(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words as code points, by length: (position in ``words``, matrix). Shorter ones than three are left out."""
    by_length: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        for at in range(0, max(1, len(word) - SPAN + STEP), STEP) if len(word) > SPAN else (0,):
            part = word[at:at + SPAN]
            if len(part) > 2:
                own = by_length.setdefault(len(part), ([], []))
                own[0].append(i)
                own[1].append(part)
    for length, (at, parts) in sorted(by_length.items()):
        yield np.array(at), np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def self_kernel(words: np.ndarray) -> np.ndarray:
    """The kernel of each word (a row of code points) with itself."""
    n, length = words.shape
    same = [[words[:, i] == words[:, j] for j in range(length)] for i in range(length)]
    prefix = [[np.ones(n, np.float32)] * (length + 1) for _ in range(length + 1)]
    for _ in range(2):
        longer = [[np.zeros(n, np.float32)] * (length + 1) for _ in range(length + 1)]
        for i in range(length):
            run = np.zeros(n, np.float32)
            for j in range(length):
                run = DECAY * run + DECAY ** 2 * same[i][j] * prefix[i][j]
                longer[i + 1][j + 1] = DECAY * longer[i][j + 1] + run
        prefix = longer
    return DECAY ** 2 * sum(same[i][j] * prefix[i][j] for i in range(length) for j in range(length))


class Triples:
    """Numbers for the letter triples of some landmark words, and how strongly each word has them.

    Letters, and pairs that begin a triple, are numbered as well; 0 stands for all
    that no landmark has. Tables thus grow with the landmarks and not with the
    letters of all scripts.
    """

    def __init__(self, marks: list[str]):
        letters = sorted({ord(c) for word in marks for c in word})
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.size = len(letters) + 1
        found = []
        for at, points in windows(marks):
            rows, norm = self.letter[points].astype(np.int64), np.sqrt(self_kernel(points))
            found += [(at, (rows[:, i] * self.size + rows[:, j]) * self.size + rows[:, k], DECAY ** (k - i + 1) / norm)
                      for i, j, k in combinations(range(rows.shape[1]), 3)]
        at, key, share = (np.concatenate([f[n] for f in found]) if found else np.zeros(0, np.int64) for n in range(3))
        keys, triple = np.unique(key, return_inverse=True)
        firsts, first = np.unique(keys // self.size, return_inverse=True)
        self.pair = np.zeros(self.size ** 2, np.int32)
        self.pair[firsts] = np.arange(1, len(firsts) + 1)
        self.triple = np.zeros((len(firsts) + 1) * self.size, np.int32)
        self.triple[(first + 1) * self.size + keys % self.size] = np.arange(1, len(keys) + 1)
        self.of_marks = np.zeros((len(keys) + 1, len(marks)), np.float32)
        np.add.at(self.of_marks, (triple + 1, at), share)

    def totals(self, points: np.ndarray, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``value`` over the triples of each word, normalised; it is given places in ``triple``."""
        rows = self.letter[points].astype(np.int32)
        total = np.zeros_like(value(rows[:, 0] * 0), np.float32)
        for i, j in combinations(range(rows.shape[1] - 1), 2):
            begins = self.pair[rows[:, i] * self.size + rows[:, j]] * self.size
            for k in range(j + 1, rows.shape[1]):
                total += np.float32(DECAY ** (k - i + 1)) * value(begins + rows[:, k])
        norm = np.sqrt(self_kernel(points))
        return total / norm.reshape(-1, *[1] * (total.ndim - 1))

    def features(self, words: list[str]) -> np.ndarray:
        """Kernel of each word with each landmark."""
        out = np.zeros((len(words), self.of_marks.shape[1]), np.float32)
        for at, points in windows(words):
            for part in range(0, len(at), 1 << 12):
                np.maximum.at(out, at[part:part + (1 << 12)], self.totals(
                    points[part:part + (1 << 12)], lambda places: self.of_marks[self.triple[places]]))
        return out


@dataclass
class ToxicityModel:
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    triples: Triples | None = None
    weights: np.ndarray | None = None
    pairs: Triples | None = None  # first words of the toxic pairs, then their second words

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The score of each word, and after them that of an unknown one."""
        scores = np.full(len(words) + 1, self.bias, np.float32)
        for at, points in windows(words) if self.triples else ():
            for part in range(0, len(at), 1 << 15):
                np.maximum.at(scores, at[part:part + (1 << 15)],
                              self.bias + self.triples.totals(points[part:part + (1 << 15)], self.weights.__getitem__))
        return scores

    def margins(self, words: Words) -> np.ndarray:
        """The score of each text's strongest word or pair; that of an unknown word for texts without any."""
        scores = self.word_scores(words.spelled)[words.codes]
        if self.pairs:
            near = self.pairs.features(words.spelled)
            first, second = near[:, :near.shape[1] // 2], near[:, near.shape[1] // 2:]
            last = np.zeros(len(words.codes), bool)
            last[words.offsets[1:][words.offsets[1:] > 0] - 1] = True
            likely = np.flatnonzero((first.max(axis=1) > 0.7)[words.codes] & ~last)
            both = (first[words.codes[likely]] * second[words.codes[likely + 1]]).max(axis=1, initial=0)
            scores[likely] = np.maximum(scores[likely], 1 - 6 * (1 - both))  # 1 for the pair itself
        padded = np.append(scores, self.bias)  # so that an empty last text has a place to point to
        out = np.maximum.reduceat(padded, words.offsets[:-1])
        return np.where(np.diff(words.offsets) > 0, out, self.bias)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Toxicity of each text from 0 to 1. Null and empty texts score lowest."""
        texts = pc.fill_null(texts, "")
        return np.concatenate([np.empty(0), *(1 / (1 + np.exp(-self.slope * self.margins(read_words(texts[a:b])) - self.shift))
                                              for a, b in text_slices(texts))])


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        xa, wa = x[active], weight[active, None]
        new = np.linalg.solve(penalty + xa.T @ (wa * xa), xa.T @ (wa[:, 0] * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit_logistic(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities; a weak pull to the middle keeps both finite."""
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    target = np.where(label, 1 - 1 / (label.sum() + 2), 1 / ((~label).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
    return float(max(w[0], 1e-3)), float(w[1])


def _telling_pairs(own: np.ndarray, offsets: np.ndarray, label: np.ndarray, used: np.ndarray, everyday: np.ndarray) -> np.ndarray:
    """Pairs of everyday words that stand together in toxic texts but hardly in clean ones, most telling first.

    Only texts that are ``used`` count.
    """
    text = np.repeat(np.arange(len(label)), np.diff(offsets))
    at = np.flatnonzero((text[:-1] == text[1:]) & used[text[:-1]] & everyday[own[:-1]] & everyday[own[1:]])
    label = label & used
    pair = own[at] * len(everyday) + own[at + 1]
    once = np.unique(np.stack([pair, text[at]]), axis=1)
    pairs, number = np.unique(once[0], return_inverse=True)
    toxic = np.bincount(number, label[once[1]], len(pairs))
    clean = np.bincount(number, minlength=len(pairs)) - toxic
    odds = np.log((toxic + 0.5) / (label.sum() + 1)) - np.log((clean + 0.5) / ((used & ~label).sum() + 1))
    strong = np.flatnonzero((toxic >= PAIR_TEXTS) & (clean <= QUOTED * (used & ~label).sum()) & (odds > 2 * TELLING))
    strong = strong[np.argsort(-toxic[strong] * odds[strong], kind="stable")][:PAIRS]
    return np.stack(np.divmod(pairs[strong], len(everyday)), axis=1)


def fit(texts: list[str | None], toxic: list[int], landmarks: int = 192, rounds: int = 4) -> ToxicityModel:
    """Train on labelled texts. Without texts of both kinds every score is the share of toxic ones."""
    label = np.array(toxic, bool)
    if not label.any() or label.all():
        share = min(max(float(label.mean()) if len(label) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(0.0, 1.0, float(np.log(share / (1 - share))))
    words = read_words(pc.fill_null(pa.array(texts, pa.string()), ""))
    index: dict[str, int] = {}
    own = np.fromiter((index.setdefault(w, len(index)) for w in words.spelled), np.int64, len(words.spelled))[words.codes]
    spelling = list(index)
    bags = [np.unique(own[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]
    counts = [np.bincount(np.concatenate([b for b, t in zip(bags, label) if t == k]), minlength=len(spelling))
              for k in (False, True)]
    used = np.fromiter((2 < len(w) <= SPAN for w in spelling), bool, len(spelling))
    share = [(c + 0.5) / (n + 1) for c, n in zip(counts, ((~label).sum(), label.sum()))]
    odds = np.log(share[1] / share[0])
    telling = np.where(used, counts[1] * odds, -np.inf)  # of toxic texts
    common = np.where(used, counts[0], -1)
    marks = np.unique(np.concatenate([np.argsort(-telling, kind="stable")[:landmarks * 2 // 3],
                                      np.argsort(-common, kind="stable")[:landmarks // 3]]))
    marks = [spelling[i] for i in marks if used[i]]
    triples = Triples(marks)
    kernel = triples.features(marks)
    values, vectors = np.linalg.eigh((kernel + kernel.T) / 2)
    good = values > 1e-3
    nystrom = vectors[:, good] / np.sqrt(values[good])

    strength, model = telling, ToxicityModel(-1.0)
    telltale = (counts[0] <= QUOTED * (~label).sum()) & (odds > TELLING)
    clean = np.flatnonzero((counts[0] > 0) & ~telltale)
    for _ in range(rounds if marks else 0):
        # The strongest word of each toxic text, against clean texts' common and most mistaken words.
        witness = np.bincount([b[np.argmax(strength[b])] for b, t in zip(bags, label) if t and len(b)],
                              minlength=len(spelling)) * telltale
        if not witness.any() or not len(clean):
            break
        hard = clean[np.argsort(-strength[clean], kind="stable")[:4000]]
        often = clean[np.argsort(-counts[0][clean], kind="stable")[:4000]]
        chosen = np.concatenate([np.flatnonzero(witness), np.unique(np.concatenate([hard, often]))])
        y = np.where(np.arange(len(chosen)) < np.count_nonzero(witness), 1.0, -1.0)
        weight = np.where(y > 0, np.sqrt(np.maximum(witness[chosen], 1)), 1.0)
        training = [spelling[i] for i in chosen]
        # Toxic words also count with a foreign letter put in.
        gapped = [(w[:i] + FOREIGN + w[i:], n) for w, n in zip(training, weight[y > 0].tolist())
                  for i in range(2, len(w) - 1) if 4 < len(w) < SPAN]
        training += [w for w, _ in gapped]
        y = np.append(y, np.ones(len(gapped)))
        weight = np.append(weight, [n / 4 for _, n in gapped])
        w = _fit_machine(triples.features(training) @ nystrom, y, weight)
        by_triple = (triples.of_marks @ (nystrom @ w[:-1])).astype(np.float32)
        model = ToxicityModel(float(w[-1]), triples=triples, weights=by_triple[triples.triple])
        strength = model.word_scores(spelling)[:-1]
    unexplained = ~label | (model.margins(words) < 0)
    pairs = _telling_pairs(own, words.offsets, label, unexplained, used & ~telltale)
    if len(pairs):
        model.pairs = Triples([spelling[i] for i in pairs.T.ravel()])
    model.slope, model.shift = _fit_logistic(model.margins(words), label)
    triples.of_marks = triples.triple = None  # scoring has the weights in their place; tasks need not hold these
    return model


def train(docs: DataFrame, labels: DataFrame, each: int = 1500) -> ToxicityModel:
    """Fit on up to ``each`` toxic and as many clean labelled texts.

    Rows whose crc32(doc_id as text) mod 4 is 2 are held out. Rows without a
    doc_id or a label are skipped. The sample is the same on every run.
    """
    ship_package(docs.sparkSession)
    usable = labels.select("doc_id", "toxic").filter("doc_id IS NOT NULL AND crc32(string(doc_id)) % 4 <> 2")
    order = F.xxhash64("doc_id")
    picked = [r for k in (0, 1) for r in usable.filter(F.col("toxic") == k).orderBy(order, "doc_id").limit(each).collect()]
    known = {r["doc_id"]: r["toxic"] for r in picked}  # bounded by ``each``
    ids = docs.sparkSession.createDataFrame([(i,) for i in known], "doc_id long")
    rows = docs.join(F.broadcast(ids), "doc_id").select("doc_id", "text").orderBy("doc_id", "text").limit(2 * each).collect()
    return fit([r["text"] for r in rows], [known[r["doc_id"]] for r in rows])


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of each row of ``docs`` (doc_id, text); other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")), pa.float64())],
                                  names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, from the labels of the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
