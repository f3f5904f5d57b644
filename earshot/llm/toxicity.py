"""Scoring texts for toxicity with a subsequence-kernel support vector machine."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.tables import stored

#: Labelled texts to learn from, about; more are sampled down to so many.
TRAINING_TEXTS = 20_000
#: Sentences of each label that one fit of the machine sees at most.
TRAINING_SENTENCES = 6_000
SENTENCE_WORDS = 12
LANDMARKS = 600
#: Fits after the first, each on the sentences that the one before found worst.
REFITS = 3
# Three characters are compared, with at most one other character between neighbours.
# A skipped character weighs DECAY.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2))
DECAY = 0.6
BUCKETS = 1 << 18
#: Rarity of triples that no training sentence holds. It is low, since disguises such as "i.d.i.o.t" are full of them.
UNSEEN = 0.3
#: Texts per call to the numeric code, which bounds its memory; sentences likewise.
TEXTS = 1000
SENTENCES = 5000

# Letters written apart, as in "a b c".
SPACED = re.compile(r"(?<=(?<!\S)\S) (?=\S(?!\S))")
EDGES = ".,;:!?\"'()[]{}|*#$%&-_"


def words_of(text: str | None) -> list[str]:
    """Words in lower case; letters written apart make one word."""
    return SPACED.sub("", (text or "").lower()).split()


def bare(words: Iterable[str]) -> list[str]:
    """Words without punctuation at their ends."""
    return [word.strip(EDGES) for word in words]


def sentences_of(text: str | None) -> list[str]:
    """Sentences as bare words joined by one space; after ``SENTENCE_WORDS`` words a new one starts."""
    found, own = [], []
    for word in words_of(text):
        own.append(word.strip(EDGES))
        if len(own) == SENTENCE_WORDS or word[-1] in ".!?":
            found.append(" ".join(own))
            own = []
    return [*found, " ".join(own)] if own else found


def subsequences(phrases: list[str], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gapped character triples of phrases: phrase number, bucket of the triple, weight.

    Triples may cross words. Rare ones weigh more, and each phrase's weights have the length 1, so
    the inner product of two phrases is a kernel. A character inserted into a word leaves most of
    its triples in place.
    """
    marked = [f" {phrase} " for phrase in phrases]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(phrases)), [len(phrase) for phrase in marked])
    parts = []
    for first, second in STEPS:
        span = first + second
        if len(codes) > span:
            key = (codes[:-span] * np.uint64(1_000_003) + codes[first:len(codes) - second]) * np.uint64(1_000_033) + codes[span:]
            key = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int64)
            inside = owner[:-span] == owner[span:]
            parts.append((owner[:-span][inside], key[inside], DECAY ** (span - 2) * rarity[key[inside]]))
    if not parts:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    owner, key, weight = map(np.concatenate, zip(*parts))
    length = np.sqrt(np.bincount(owner, weight**2, len(phrases)))
    return owner, key, weight / length[owner]


def rarity_of_triples(sentences: list[str]) -> np.ndarray:
    """For each bucket, the logarithm of how many sentences there are for one that holds it."""
    holding = np.zeros(BUCKETS)
    for start in range(0, len(sentences), SENTENCES):
        owner, key, _ = subsequences(sentences[start:start + SENTENCES], np.ones(BUCKETS))
        holding += np.bincount(np.unique(owner * BUCKETS + key) % BUCKETS, minlength=BUCKETS)
    return np.where(holding > 0, np.log((len(sentences) + 2) / (holding + 1)), UNSEEN)


class Landmarks:
    """The Nyström approximation of the kernel: coordinates in the space that landmark sentences span."""

    def __init__(self, sentences: list[str], rarity: np.ndarray):
        self.rarity = rarity
        owner, key, weight = subsequences(sentences, rarity)
        self.keys, at = np.unique(key, return_inverse=True)
        landmarks = np.zeros((len(self.keys), len(sentences)))
        np.add.at(landmarks, (at, owner), weight)
        values, vectors = np.linalg.eigh(landmarks.T @ landmarks)
        self.basis = (landmarks @ (vectors[:, values > 1e-4] / np.sqrt(values[values > 1e-4]))).astype(np.float32)

    def coordinates(self, sentences: list[str]) -> np.ndarray:
        out = [np.zeros((0, self.basis.shape[1]))]
        for start in range(0, len(sentences), 200):
            own = sentences[start:start + 200]
            owner, key, weight = subsequences(own, self.rarity)
            at = np.searchsorted(self.keys, key).clip(max=len(self.keys) - 1)
            known = self.keys[at] == key
            shared = np.bincount(owner[known] * len(self.keys) + at[known], weight[known], len(own) * len(self.keys))
            out.append(shared.reshape(len(own), -1).astype(np.float32) @ self.basis)
        return np.concatenate(out)

    def triple_weights(self, weights: np.ndarray) -> np.ndarray:
        """One weight for each bucket that gives the same products as ``weights`` of coordinates."""
        triples = np.zeros(BUCKETS)
        triples[self.keys] = self.basis @ weights
        return triples


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last is the bias.

    Newton steps: only examples inside the margin count, until these stay the same.
    ``y`` is 1 or -1; both classes weigh the same in all.
    """
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    weights, inside = np.zeros(x.shape[1]), np.ones(len(y), dtype=bool)
    for _ in range(50):
        scaled = x[inside] * share[inside, None]
        weights = np.linalg.solve(scaled.T @ x[inside] + penalty * np.eye(x.shape[1]), scaled.T @ y[inside])
        now = y * (x @ weights) < 1
        if (now == inside).all():
            break
        inside = now
    return weights


@dataclass
class ToxicityModel:
    """Weights of the gapped triples, and how a text's two worst words make its score."""

    rarity: np.ndarray
    triples: np.ndarray
    bias: float
    worst: np.ndarray

    def phrase_scores(self, phrases: list[str]) -> np.ndarray:
        """Distance of each word or sentence from the margin's middle: positive for insults."""
        out = [np.zeros(0)]
        for start in range(0, len(phrases), SENTENCES):
            own = phrases[start:start + SENTENCES]
            owner, key, weight = subsequences(own, self.rarity)
            out.append(np.bincount(owner, self.triples[key] * weight, len(own)) + self.bias)
        return np.concatenate(out)

    def worst_words(self, texts: pd.Series) -> np.ndarray:
        """The two highest word scores of each text; -2 where there is none."""
        return np.concatenate([np.zeros((0, 2)), *(self._worst_words(texts[at:at + TEXTS]) for at in range(0, len(texts), TEXTS))])

    def _worst_words(self, texts: pd.Series) -> np.ndarray:
        words = texts.map(words_of)
        number, distinct = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
        scores = np.maximum(self.phrase_scores(bare(distinct)), -2.0)[number]
        out, at = np.full((len(texts), 2), -2.0), 0
        for row, count in enumerate(words.map(len)):
            own = scores[at:at + count]
            if count:
                out[row, :min(2, count)] = np.sort(own)[::-1][:2] if count < 3 else -np.partition(-own, 1)[:2]
            at += count
        return out

    def scores(self, texts: pd.Series) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.column_stack([self.worst_words(texts), np.ones(len(texts))]) @ self.worst)))

    def score(self, text: Column) -> Column:
        """Probability-like score of a text, from 0 to 1; null counts as empty."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts))

        return scored(text)


def _worst_sentences(texts: DataFrame, score: Callable[[list[str]], np.ndarray], toxic_each: int, clean_each: int) -> pd.DataFrame:
    """The sentences of highest score in each toxic and each clean text: toxic, place (from 0), score, sentence."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                sentences = sentences_of(text)
                scores = score(sentences)
                best = np.argsort(-scores, kind="stable")[:toxic_each if toxic else clean_each]
                rows += [(toxic, place, scores[n], sentences[n]) for place, n in enumerate(best)]
            yield pd.DataFrame(rows, columns=["toxic", "place", "score", "sentence"])

    found = texts.mapInPandas(pick, "toxic int, place int, score double, sentence string").toPandas()
    return found.sort_values(["score", "sentence"], ascending=False)


def _by_chance(sentences: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(s.encode("utf-8", "surrogatepass")) for s in sentences], dtype=float)


def fit_toxicity(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from labelled texts (text, toxic 0 or 1), about ``training_texts`` of them at most.

    A support vector machine tells sentences of toxic texts from those of clean ones. Its kernel
    counts common gapped subsequences, so disguised insults stay close to plain ones; the Nyström
    method approximates it from landmark sentences. Most sentences of a toxic text are harmless, so
    the machine is fitted again on those that it found worst, against the worst and others of clean texts. As the
    kernel is a sum over triples, the landmarks' weights add up to one weight for each triple, which
    also scores single words. A text's score follows from its two worst words.

    Equal texts count once, as toxic if any of them is. Rows with a null label are ignored; without
    sentences of both labels, all texts get the share of toxic ones as their score.
    """
    known = labelled.where(F.col("toxic").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    keep = min(1.0, training_texts / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text", F.lit(5)), F.lit(1_000_000)) < keep * 1_000_000)
    sample = stored(sample.groupBy(F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")), "labelled-texts")
    texts, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()

    drawn = _worst_sentences(sample, _by_chance, 10, 2)
    insults, plain = (drawn["sentence"][drawn["toxic"] == label].head(TRAINING_SENTENCES).tolist() for label in (1, 0))
    if not insults or not plain:
        prior = np.log((toxic + 1) / (texts - toxic + 1))
        return ToxicityModel(np.ones(BUCKETS), np.zeros(BUCKETS), 0.0, np.array([0.0, 0.0, prior]))
    rarity = rarity_of_triples(drawn["sentence"].tolist())
    model = _fit_sentences(insults, plain, rarity)
    for _ in range(REFITS):
        worst = _worst_sentences(sample, model.phrase_scores, 3, 1)
        insults = worst["sentence"][(worst["toxic"] == 1) & ((worst["place"] == 0) | (worst["score"] > 0))].head(TRAINING_SENTENCES).tolist()
        mistaken = worst["sentence"][worst["toxic"] == 0].head(TRAINING_SENTENCES // 2).tolist()
        model = _fit_sentences(insults, plain[:TRAINING_SENTENCES // 2] + mistaken, rarity)

    @F.pandas_udf("array<double>")
    def worst_words(found: pd.Series) -> pd.Series:
        return pd.Series(list(model.worst_words(found)))

    # Two numbers and a label for each text of the bounded sample.
    rows = sample.select(worst_words("text").alias("worst"), "toxic").toPandas()
    model.worst = _fit_logistic(np.stack(rows["worst"].to_numpy()), rows["toxic"].to_numpy(dtype=float))
    return model


def _fit_sentences(insults: list[str], plain: list[str], rarity: np.ndarray) -> ToxicityModel:
    # Spread over the lists, which are in order of their scores.
    evenly = lambda sentences: sentences[::-(-len(sentences) // (LANDMARKS // 2))]
    landmarks = Landmarks(evenly(insults) + evenly(plain), rarity)
    weights = fit_svm(landmarks.coordinates(insults + plain), np.repeat([1.0, -1.0], [len(insults), len(plain)]))
    return ToxicityModel(rarity, landmarks.triple_weights(weights[:-1]), float(weights[-1]), np.zeros(3))


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1]), x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
