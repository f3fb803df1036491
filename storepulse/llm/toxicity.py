"""Toxicity scores from subword-bag embeddings.

A word is the average of the embeddings of its character n-grams, a document
the average of its words, and a linear softmax over two classes reads that
average. Embeddings and softmax are trained jointly in numpy. Misspelt and
unseen words share n-grams with known ones, so they get a meaning too.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import id_sample

NO_EVIDENCE = -0.01  # log odds
WORD = re.compile(r"[^\W\d_]+|\d+")


@dataclass(frozen=True)
class Settings:
    """``max_examples`` bounds the training sample, half of it per class. An
    n-gram takes part if its count in one class is ``min_surprise`` standard
    deviations from an even share and its rate ``min_ratio`` times the other's."""

    max_examples: int = 6000
    min_gram: int = 3
    max_gram: int = 5
    log2_buckets: int = 17
    dimensions: int = 8
    steps: int = 100
    rate: float = 0.05
    min_surprise: float = 6.0
    min_ratio: float = 5.0
    scale: float = 100.0
    seed: int = 7


def grams(word: str, s: Settings) -> list[int]:
    """Buckets of the word itself and of its n-grams, with its ends marked."""
    marked = f"<{word}>"
    sizes = range(s.min_gram, min(s.max_gram, len(marked) - 1) + 1)
    parts = [marked] + [marked[i : i + n] for n in sizes for i in range(len(marked) - n + 1)]
    mask = (1 << s.log2_buckets) - 1
    return [zlib.crc32(p.encode("utf-8", "replace")) & mask for p in parts]


class ToxicityModel:
    """A trained model, reduced to what scoring needs: how far each n-gram
    bucket moves the toxic class against the other, and the bias."""

    def __init__(self, settings: Settings, pull: np.ndarray, bias: float):
        self.settings, self.pull, self.bias = settings, pull.tolist(), float(bias)

    def of_word(self, word: str) -> float:
        parts = grams(word, self.settings)
        return sum([self.pull[g] for g in parts]) / len(parts)

    def scores(self, texts: pd.Series, kept: dict[str, float], max_kept: int = 500_000) -> pd.Series:
        """Probability of the toxic class; ``kept`` holds word values between calls."""
        out = np.empty(len(texts))
        for i, text in enumerate(texts):
            words = WORD.findall((text or "").lower())
            new = {w: self.of_word(w) for w in set(words) if w not in kept}
            if len(kept) + len(new) > max_kept:
                kept.clear()
                new = {w: self.of_word(w) for w in set(words)}
            kept.update(new)
            out[i] = self.settings.scale * sum([kept[w] for w in words]) / max(1, len(words)) + self.bias
        return pd.Series(1 / (1 + np.exp(-np.clip(out, -500, 500))))


def fit(texts: list[str | None], toxic: np.ndarray, settings: Settings = Settings()) -> ToxicityModel:
    """Train on whole texts and their 0/1 labels with full-batch Adam.

    Classes weigh alike whatever their shares. With one class, no text or no
    n-gram that tells the classes apart, the model scores every document just
    below 0.5: without evidence no text is called toxic.
    """
    s, y = settings, np.asarray(toxic, "f8")
    buckets = 1 << s.log2_buckets
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel(s, np.zeros(buckets), NO_EVIDENCE)
    vocabulary: dict[str, int] = {}
    doc, word, share = array("i"), array("i"), array("f")
    for i, text in enumerate(texts):
        counts = Counter(WORD.findall((text or "").lower()))
        total = sum(counts.values())
        for w, n in counts.items():
            doc.append(i)
            word.append(vocabulary.setdefault(w, len(vocabulary)))
            share.append(s.scale * n / total)
    doc, word, share = np.array(doc), np.array(word), np.array(share)
    gram, sizes, n_words = array("i"), np.empty(len(vocabulary), "i4"), len(vocabulary)
    for i, w in enumerate(vocabulary):
        found = grams(w, s)
        gram.extend(found)
        sizes[i] = len(found)
    del vocabulary
    gram, owner = np.array(gram), np.repeat(np.arange(n_words, dtype="i4"), sizes)

    # Only n-grams that are clearly more common in one class take part: with far more n-grams than
    # documents, the others would let the model learn its sample by heart.
    pairs = [np.bincount(gram, np.bincount(word[y[doc] == c], minlength=n_words)[owner], buckets) for c in (0, 1)]
    expected = pairs[0] / pairs[0].sum(), pairs[1] / pairs[1].sum()
    chance = (pairs[0] + pairs[1]) * pairs[1].sum() / (pairs[0].sum() + pairs[1].sum())
    surprise = np.abs(pairs[1] - chance) / np.sqrt(np.maximum(chance, 1e-9))
    chosen = np.flatnonzero((surprise >= s.min_surprise) & (np.maximum(*expected) >= s.min_ratio * np.minimum(*expected)))
    if len(chosen) == 0:
        return ToxicityModel(s, np.zeros(buckets), NO_EVIDENCE)
    row = np.full(buckets, len(chosen))
    row[chosen] = np.arange(len(chosen))
    gram = row[gram]  # the last row belongs to all others and stays at zero

    rng = np.random.default_rng(s.seed)
    weights = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    params = [rng.normal(0, 0.01, (len(chosen) + 1, s.dimensions)), rng.normal(0, 0.5, (s.dimensions, 2)), np.zeros(2)]
    params[0][-1] = 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, s.steps + 1):
        embedding, softmax, bias = params
        # Everything up to the softmax is an average, so the class direction can be applied first.
        direction = softmax[:, 1] - softmax[:, 0]
        of_word = np.bincount(owner, (embedding * direction).sum(axis=1)[gram], n_words) / sizes
        logit = np.bincount(doc, of_word[word] * share, len(y)) + bias[1] - bias[0]
        error = weights * (1 / (1 + np.exp(-np.clip(logit, -500, 500))) - y)
        on_word = np.bincount(word, error[doc] * share, n_words) / sizes
        on_gram = np.bincount(gram, on_word[owner], len(chosen) + 1)
        on_gram[-1] = 0
        on_direction = (embedding * on_gram[:, None]).sum(axis=0)
        gradients = [np.outer(on_gram, direction), np.stack([-on_direction, on_direction], axis=1), np.array([-error.sum(), error.sum()])]
        for p, g, (m, v) in zip(params, gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= s.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    embedding, softmax, bias = params
    pull = np.zeros(buckets)
    pull[chosen] = (embedding * (softmax[:, 1] - softmax[:, 0])).sum(axis=1)[:-1]
    return ToxicityModel(s, pull, bias[1] - bias[0])


def train_toxicity(examples: DataFrame, settings: Settings = Settings()) -> ToxicityModel:
    """A model from ``examples`` (doc_id, text, toxic), of which it takes at
    most ``max_examples``: of each class those whose id hashes are smallest.
    Rows without a label are left out."""
    rows = []
    for label in (0, 1):
        rows += id_sample(examples.where(F.col("toxic") == label), settings.max_examples // 2).select("text", "toxic").collect()
    return fit([r.text for r in rows], np.array([r.toxic for r in rows]), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic by the whole
    text. Null and empty texts get the model's bias. Repeated rows and other
    columns pass through; a column named ``score`` is replaced."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept: dict[str, float] = {}
        for texts in batches:
            yield model.scores(texts, kept)

    return docs.withColumn("score", score("text"))
