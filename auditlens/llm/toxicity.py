"""Toxicity scores by weak supervision.

Many simple voters look at a document: lexicons of words and word stems, and
patterns of shouting and insult. A generative model of the votes estimates how
often each voter speaks up on toxic and on clean documents and how strongly
voters repeat each other, and gives each training document a posterior label.
A linear classifier over the lexicon entries is trained on those posteriors
and scores every document by its whole text.

The lexicons are learned from labelled documents, so that they cover whatever
languages the labels cover. Learning uses at most ``sample_rows`` labelled
rows, spread evenly over the labels by a hash of the id; lexicon, votes and
classifier are bounded by that number and by ``entries``, and scoring covers
all rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 30_000
ENTRIES = 600
STEM_LENGTHS = (4, 5, 6, 7)
LEXICONS = 24  # voters that the learned entries are dealt to

_BLOCK_ROWS = 2_000

_WORD = re.compile(r"\w+")

# English insults that need no learning.
INSULTS = frozenset("idiot moron stupid loser pathetic worthless scum trash disgusting clown bastard jerk dumb filthy".split())

PATTERNS = (
    re.compile(r"\b(?:you|he|she|they)(?:'re| are| is) (?:a |an |such a )?(?:\w+ )?(?:" + "|".join(sorted(INSULTS)) + r")\b", re.I),
    re.compile(r"\b(?:shut up|go away|hate you|get lost)\b", re.I),
    re.compile(r"[!?]{3,}"),
    re.compile(r"\b[A-Z]{4,}(?: [A-Z]{4,}){3,}\b"),
)


def terms(text: str) -> set[str]:
    """The words of a text in lower case and, marked with ``*``, their stems."""
    words = set(_WORD.findall(text.lower()))
    return words | {f"{w[:n]}*" for w in words for n in STEM_LENGTHS if len(w) > n}


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, clean = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else clean).update(terms(text))
        found = pd.DataFrame({"term": list(toxic | clean)})
        yield found.assign(toxic=[toxic[t] for t in found["term"]], clean=[clean[t] for t in found["term"]])


def learn_lexicon(sample: DataFrame, entries: int) -> list[str]:
    """The terms that tell toxic from clean documents best, strongest first.

    Strength is the likelihood ratio of a term's counts against equal rates in
    both classes; only terms at least five times as frequent in toxic
    documents count.
    """
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return []
    counts = sample.mapInPandas(_term_counts, "term string, toxic long, clean long")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic >= 3")
    share = totals["toxic"] / (totals["toxic"] + totals["clean"])
    both = F.col("toxic") + F.col("clean")
    gain = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))
    ).otherwise(0.0)
    often = F.col("toxic") / totals["toxic"] >= 5 * F.col("clean") / totals["clean"]
    best = counts.filter(often).withColumn("gain", gain).orderBy(F.desc("gain"), "term").limit(entries)
    return [r["term"] for r in best.collect()]


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the positive class for each row of 0/1 votes.

    Expectation maximisation over each voter's two firing rates and the share
    of positives. Voters that agree more than the classes explain are
    correlated; each voter's evidence is divided by the number of voters it
    effectively repeats.
    """
    posterior = start.astype(float)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-4, 1 - 1e-4)
        yes = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        no = ((1 - posterior) @ votes + 0.5) / ((1 - posterior).sum() + 1)
        rest = votes - (posterior[:, None] * yes + (1 - posterior)[:, None] * no)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        repeats = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 1)
        weight = 1 / repeats.sum(axis=0)
        odds = votes @ (weight * np.log(yes / no)) + (1 - votes) @ (weight * np.log((1 - yes) / (1 - no)))
        posterior = 1 / (1 + np.exp(-np.clip(odds + np.log(share / (1 - share)), -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Weights, then the intercept, of a logistic regression on soft labels (Newton steps).

    The sums of a step go over blocks of rows, so it needs little more memory
    than the features themselves.
    """
    size = features.shape[1] + 1
    penalty = np.full(size, ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(size)
    for _ in range(rounds):
        gradient, hessian = penalty * weights, np.diag(penalty)
        for at in range(0, len(features), _BLOCK_ROWS):
            x = features[at : at + _BLOCK_ROWS].astype(float)
            x = np.hstack([x, np.ones((len(x), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            gradient += x.T @ (p - target[at : at + _BLOCK_ROWS])
            hessian += x.T @ (x * (p * (1 - p) + 1e-6)[:, None])
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, entries: int = ENTRIES) -> dict[str, float]:
    """Weight of each lexicon entry; the key ``""`` holds the intercept.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``. Rows with a
    NULL id or label teach nothing; labels that name one document twice count
    once. Without both classes the model knows only the share of toxic labels.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    known = known.groupBy("_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    sample = (
        docs.join(F.broadcast(known), F.col("doc_id") == F.col("_id"))  # at most sample_rows ids
        .select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
        .checkpoint()
    )
    lexicon = learn_lexicon(sample, entries)
    place = {term: k for k, term in enumerate(lexicon)}

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(place[t] for t in terms(text) & place.keys()) for text in batch["text"]]
            signs = [[bool(INSULTS & terms(text)), *(bool(p.search(text)) for p in PATTERNS)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "found": found, "signs": signs})

    rows = sample.mapInPandas(look, "doc_id long, toxic int, found array<int>, signs array<boolean>").orderBy("doc_id").toPandas()
    gold = rows["toxic"].to_numpy(float)
    if not lexicon:
        share = (gold.sum() + 0.5) / (len(gold) + 1)
        return {"": float(np.log(share / (1 - share)))}
    features = np.zeros((len(rows), len(lexicon)), np.uint8)
    for row, found in zip(features, rows["found"]):
        row[found] = 1
    lexicons = np.stack([features[:, k::LEXICONS].max(axis=1) for k in range(min(LEXICONS, len(lexicon)))], axis=1).astype(float)
    signs = np.array(rows["signs"].tolist(), float)
    votes = np.hstack([lexicons, signs, gold[:, None]])  # the annotators vote too
    weights = fit_linear(features, label_model(votes, gold))
    return dict(zip([*lexicon, ""], weights.tolist()))


def toxicity_score(text: Column, weights: dict[str, float]) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL scores as the empty text."""
    intercept, entries = weights[""], {t: w for t, w in weights.items() if t}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = texts.map(lambda t: intercept + sum(entries[x] for x in terms(t) & entries.keys()))
        return 1 / (1 + np.exp(-odds.astype(float).clip(-30, 30)))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, labels: DataFrame, learns: Column | None = None, **bounds: int) -> DataFrame:
    """``doc_id, score`` of every document, learned from ``labels`` on rows where ``learns`` holds.

    Only texts and labels enter the model. Repeated rows get equal scores; an
    empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    weights = fit_toxicity(texts, labels if learns is None else labels.filter(learns), **bounds)
    return texts.select("doc_id", toxicity_score(F.col("text"), weights).alias("score"))
