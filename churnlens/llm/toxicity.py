"""Toxicity filter: a chain of sparse linear classifiers.

The chain predicts one category after another, and each later model also sees the probabilities that
earlier ones gave. For training, those probabilities are out-of-fold: every row is scored by a model
that never saw it, so later models learn how far earlier ones can be trusted on new text.

Features are the distinct words of a text, each present or not. An L1 penalty leaves weights only on
telling words, so the length of a text does not matter and the trained chain is a small table.
Labelled rows are bounded in number, so one task trains the chain; all documents are scored in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled documents that training uses, taken in the order of a hash of their ids.
TRAINING_ROWS = 10_000
FOLDS = 3
# Words of the vocabulary stand in this many training texts at least.
MIN_TEXTS = 3
PENALTY = 0.0004
# Weight of a clean document that is rejected, against a toxic one that is missed.
CLEAN_WEIGHT = 2.0
# Steps of the solver between looks at the words left out, and the most looks.
STEPS = 150
LOOKS = 6
WORDS = re.compile(r"[^\W_]+")


@dataclass
class Chain:
    """Trained models, in the order of ``categories``; the last one rejects from ``threshold`` on.

    ``weights`` holds a weight per category for each telling word, ``priors`` the weights of earlier
    categories' probabilities and, in the last column, of the constant.
    """

    categories: tuple[str, ...]
    weights: dict[str, np.ndarray]
    priors: np.ndarray
    threshold: float

    def probabilities(self, text: str) -> list[float]:
        """One per category; 0 for texts without any telling word."""
        found = self.weights.keys() & set(WORDS.findall(text.lower()))
        if not found:
            return [0.0] * len(self.categories)
        sums = sum((self.weights[w] for w in sorted(found)), np.zeros(len(self.categories)))
        earlier: list[float] = []
        for total, prior in zip(sums, self.priors):
            earlier.append(float(_probability(total + prior[:len(earlier)] @ np.array(earlier) + prior[-1])))
        return earlier


def _probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def _fit(row: np.ndarray, word: np.ndarray, dense: np.ndarray, label: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the words and of the dense columns. Text ``row[i]`` contains ``word[i]``.

    Accelerated proximal gradient steps on the words that matter; words left out join when their
    gradient exceeds the penalty.
    """
    n, weights, free = len(label), np.zeros(n_words), np.zeros(dense.shape[1])
    for look in range(LOOKS):
        margin = np.bincount(row, weights[word], n) + dense @ free
        gradient = np.bincount(word, (_probability(margin) - label)[row], n_words) / n
        joins = (weights == 0) & (np.abs(gradient) > PENALTY * 1.01)
        if look and not joins.any():
            break
        used = np.flatnonzero(joins | (weights != 0))
        place = np.full(n_words, -1)
        place[used] = np.arange(len(used))
        inside = place[word] >= 0
        r, c = row[inside], place[word[inside]]

        def product(v: np.ndarray) -> np.ndarray:
            return np.bincount(r, v[c], n) + dense @ v[len(used):]

        def transposed(u: np.ndarray) -> np.ndarray:
            return np.r_[np.bincount(c, u[r], len(used)), dense.T @ u]

        v = np.ones(len(used) + dense.shape[1])
        for _ in range(12):
            v = transposed(product(v / np.linalg.norm(v)))
        step = 4 * n / (1.05 * np.linalg.norm(v))
        now = ahead = np.r_[weights[used], free]
        pace = 1.0
        for _ in range(STEPS):
            new = ahead - step / n * transposed(_probability(product(ahead)) - label)
            new[:len(used)] = np.sign(new[:len(used)]) * np.maximum(np.abs(new[:len(used)]) - step * PENALTY, 0)
            if (ahead - new) @ (new - now) > 0:  # gone too far: start over from here
                pace = 1.0
            faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
            ahead = new + (pace - 1) / faster * (new - now)
            now, pace = new, faster
        weights[used], free = now[:len(used)], now[len(used):]
    return weights, free


def _best_threshold(probability: np.ndarray, label: np.ndarray) -> float:
    """Where the out-of-fold rows have the least weighted errors; in the middle of the best gap."""
    order = np.argsort(probability)
    p, y = probability[order], label[order]
    # Rejecting from place i on misses the toxic rows before it and rejects the clean ones after it.
    cost = np.r_[0, np.cumsum(y)] + CLEAN_WEIGHT * np.r_[np.cumsum((1 - y)[::-1])[::-1], 0]
    edges = np.r_[0, p, 1]
    i = int(cost.argmin())
    return float((edges[i] + edges[i + 1]) / 2)


def _train(categories: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order", ignore_index=True)
        word, vocabulary = pd.factorize(np.concatenate([np.array(w, object) for w in rows.words]), sort=True)
        common = np.bincount(word, minlength=len(vocabulary)) >= MIN_TEXTS
        row, inside = np.repeat(np.arange(len(rows)), rows.words.map(len)), common[word]
        row, word, vocabulary = row[inside], (np.cumsum(common) - 1)[word[inside]], vocabulary[common]
        fold, dense, out = np.arange(len(rows)) % FOLDS, np.ones((len(rows), 1)), []
        for category in categories:
            label, unseen = rows[category].to_numpy(), np.zeros(len(rows))
            for k in range(FOLDS):
                seen = fold != k
                place, inside = np.cumsum(seen) - 1, seen[row]
                weights, free = _fit(place[row[inside]], word[inside], dense[seen], label[seen], len(vocabulary))
                margin = np.bincount(row, weights[word], len(rows)) + dense @ free
                unseen[~seen] = _probability(margin[~seen])
            weights, free = _fit(row, word, dense, label, len(vocabulary))
            out += [(category, vocabulary[i], weights[i]) for i in np.flatnonzero(weights)]
            out += [(category, f" {name}", value) for name, value in zip([*categories[:dense.shape[1] - 1], "constant"], free)]
            dense = np.c_[dense[:, :-1], unseen, dense[:, -1]]
        out.append((category, " threshold", _best_threshold(unseen, label)))
        return pd.DataFrame(out, columns=["category", "term", "weight"])

    return train


def train_chain(documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int = TRAINING_ROWS) -> Chain:
    """A chain for ``categories``, in this order.

    ``labels`` has ``doc_id`` and a 0/1 column per category. Rows with a null are left out, and of the
    rest at most ``max_rows`` are used. The threshold is the one that serves the training rows best when
    models score rows that they haven't seen. Without any labelled document, the chain rejects nothing; if
    all documents have the same label in a category, nothing can be learned, and a ValueError is raised.
    """
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(WORDS.findall(t.lower()))))

    chosen = (labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).na.drop()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .select(*categories, F.xxhash64("doc_id").alias("order"), words("text").alias("words")))
    size = len(categories)

    def trained(group: pd.DataFrame) -> pd.DataFrame:
        alike = [c for c in categories if group[c].nunique() < 2]
        if alike:
            return pd.DataFrame({"category": alike, "term": " alike", "weight": 0.0})
        return _train(categories)(group)

    # The group is bounded by max_rows, and the result by its vocabulary.
    table = rows.groupBy().applyInPandas(trained, "category string, term string, weight double").toPandas()
    if (table.term == " alike").any():
        raise ValueError(f"all labelled documents have the same label in: {', '.join(table.category)}")
    chain = Chain(tuple(categories), {}, np.zeros((size, size + 1)), 1.0)
    places = {f" {c}": i for i, c in enumerate(categories)} | {" constant": size}
    for category, term, weight in table.itertuples(index=False):
        k = chain.categories.index(category)
        if term == " threshold":
            chain.threshold = weight
        elif term in places:
            chain.priors[k, places[term]] = weight
        else:
            chain.weights.setdefault(term, np.zeros(size))[k] = weight
    return chain


def _probabilities(text: Column, chain: Chain) -> Column:
    """A struct with ``p_<category>`` for each category."""
    names = [f"p_{c}" for c in chain.categories]

    @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([chain.probabilities(t) for t in batch], columns=names)

    return scored(F.coalesce(text, F.lit("")))


def score(documents: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, ``p_<category>`` for each category, and ``rejected`` (the last one exceeds the threshold).

    One row comes out for each row that goes in. A null text counts as empty. Texts without any telling
    word have the probability 0.
    """
    return (documents.select("doc_id", _probabilities(F.col("text"), chain).alias("p")).select("doc_id", "p.*")
            .withColumn("rejected", F.col(f"p_{chain.categories[-1]}") > chain.threshold))


def clean_documents(documents: DataFrame, chain: Chain) -> DataFrame:
    """The rows of ``documents`` that ``score`` doesn't reject, as they are."""
    scored = documents.select(F.struct("*").alias("row"), _probabilities(F.col("text"), chain).alias("p"))
    return scored.where(F.col(f"p.p_{chain.categories[-1]}") <= chain.threshold).select("row.*")
