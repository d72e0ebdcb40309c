"""Mixing a corpus to target shares of domains that documents belong to in part.

A classifier learned from labelled documents gives every document a posterior
over the domains. Each document then gets a nonnegative rate, the expected
number of its copies in the mix, such that the expected tokens per domain meet
the target. The rates solve a least-squares problem by projected gradient
steps; every step is one small aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.llm.ngrams import class_counts, labelled_sample, log_ratios, sliced, weigh
from vestis.llm.storage import checkpointed

BITS = 18
#: Domains of the labelled documents.
DOMAINS = ("good", "poor", "toxic")
STEPS_PER_TABLE = 5


def domain_of(quality: int, toxic: int) -> int:
    return 2 if toxic else 0 if quality else 1


class DomainClassifier:
    """Log-linear model of the domains over hashed n-grams, counted once per document."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray) -> None:
        """``counts`` has the documents with each n-gram by domain, ``sizes`` all documents by domain."""
        whole = counts.sum(axis=0)
        shunned = log_ratios(whole, counts[0]) < 0  # by good documents; only these n-grams tell domains apart
        self.weights = np.stack([log_ratios(whole, own) for own in counts]) * shunned
        self.prior = np.log((sizes + 1) / (sizes.sum() + len(sizes)))
        self.plain = self.prior

    def learn_plain(self, sizes: np.ndarray) -> None:
        """Set the odds of texts without evidence from the labelled ones of that kind, by domain."""
        self.plain = np.log((sizes + 0.1) / (sizes.sum() + 0.1 * len(sizes)))

    def evidence(self, text: bytes | None) -> np.ndarray:
        """Log odds for each domain from the n-grams of a text."""
        return weigh(text, self.weights, BITS)

    def posterior(self, text: bytes | None) -> np.ndarray:
        """Probability of each domain; that of labelled texts without evidence where this one has none."""
        evidence = self.evidence(text)
        scores = evidence + self.prior if evidence.any() else self.plain
        odds = np.exp(scores - scores.max())
        return odds / odds.sum()


def learn_domains(docs: DataFrame, labels: DataFrame, labelled: int = 20_000) -> DomainClassifier:
    """Classifier learned from the documents of at most ``labelled`` labels."""
    classes = {doc_id: 1 + domain_of(quality, toxic) for doc_id, quality, toxic in labelled_sample(labels, labelled)}
    counts = np.zeros((len(DOMAINS), 1 << BITS))
    counted = class_counts(docs, classes, BITS, whole=False)[1:]
    counts[:len(counted)] = counted
    sizes = np.bincount(list(classes.values()), minlength=len(DOMAINS) + 1)[1:].astype(float)
    classifier = DomainClassifier(counts, sizes)
    classifier.learn_plain(_plain_documents(docs, classes, classifier))
    return classifier


def _plain_documents(docs: DataFrame, classes: dict[object, int], classifier: DomainClassifier) -> np.ndarray:
    """How many labelled documents of each domain have no n-gram that tells domains apart."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            plain = [classes[i] - 1 for i, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
                     if i in classes and not classifier.evidence(text.as_py()).any()]
            yield pa.RecordBatch.from_arrays([pa.array(plain, pa.int64())], ["domain"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(count, "domain long").groupBy("domain").count().collect()
    counts = np.zeros(len(DOMAINS))
    counts[[r["domain"] for r in found]] = [r["count"] for r in found]
    return counts


def with_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """``docs`` with ``tokens`` (words plus one end) and a column ``p_<domain>`` for each domain."""
    names = ["tokens", *(f"p_{d}" for d in DOMAINS)]
    docs = docs.drop(*names)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [t.encode() if t else b"" for t in batch["text"].to_pylist()]
            tokens = pa.array([len(t.split()) + 1 for t in texts], pa.int64())
            shares = np.array([classifier.posterior(t) for t in texts]).reshape(-1, len(DOMAINS))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, *(pa.array(c) for c in shares.T)],
                                             [*batch.schema.names, *names])

    schema = docs.withColumn("tokens", F.lit(0).cast("long")).withColumns({n: F.lit(0.0) for n in names[1:]}).schema
    return docs.mapInArrow(predict, schema)


def fit_rates(weighed: DataFrame, target: dict[str, float], keep: str = "good", tolerance: float = 1e-3,
              max_steps: int = 60) -> DataFrame:
    """``weighed`` (with tokens and posteriors) with ``rate``, from projected gradient least squares.

    ``target`` gives each domain's share of the mix's tokens. The mix is as
    large as it takes to hold the domain ``keep`` once. The squared error of
    each domain's tokens is divided by the tokens it has, with which steps of
    length 1 never overshoot; they end when no share is off by more than
    ``tolerance``, or moves by a tenth of that. An unreachable target is met as
    well as rates of 0 and more allow.
    """
    p = [F.col(f"p_{d}") for d in DOMAINS]
    weighed = weighed.withColumn("rate", F.lit(1.0))
    have = np.array(weighed.agg(*(F.coalesce(F.sum(F.col("tokens") * x), F.lit(0.0)) for x in p)).first(), float)
    shares = np.array([target.get(d, 0.0) for d in DOMAINS])
    wanted = shares / shares.sum() * have[DOMAINS.index(keep)] / (target[keep] / shares.sum())
    now = have
    for step in range(1, max_steps + 1):
        off = (now - wanted) / np.maximum(have, 1.0)
        if np.abs(now - wanted).max() <= tolerance * max(wanted.sum(), 1.0):
            break
        gradient: Column = sum((x * float(o) for x, o in zip(p, off, strict=True)), F.lit(0.0))
        weighed = weighed.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - gradient))
        if step % STEPS_PER_TABLE == 0:
            weighed = checkpointed(weighed)
        before, now = now, np.array(weighed.agg(*(F.sum(F.col("tokens") * F.col("rate") * x) for x in p)).first(), float)
        if np.abs(now - before).max() <= tolerance / 10 * max(wanted.sum(), 1.0):
            break
    return weighed


def document_rates(docs: DataFrame, labels: DataFrame, target: dict[str, float]) -> DataFrame:
    """One row per document: doc_id, text_hash, tokens, posteriors and rate.

    Null and empty texts have one token and the posterior of a text without
    evidence. Repeated rows get equal rates.
    """
    classifier = learn_domains(docs, labels)
    weighed = with_posteriors(docs.select("doc_id", "text"), classifier)
    return fit_rates(checkpointed(weighed.withColumn("text_hash", F.xxhash64("text")).drop("text")), target)


def mix(docs: DataFrame, labels: DataFrame, target: dict[str, float], seed: int = 0) -> DataFrame:
    """``docs`` with each row as many times as its rate says, in the same columns.

    The fraction of a rate is settled by a hash of the row's id and text.
    """
    classifier = learn_domains(docs, labels)
    added = ["tokens", *(f"p_{d}" for d in DOMAINS), "rate"]
    weighed = checkpointed(with_posteriors(docs.select("doc_id", "text"), classifier)
                           .select("doc_id", F.xxhash64("text").alias("_text_hash"), *added[:-1]))
    chance = F.pmod(F.xxhash64("doc_id", "_text_hash", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    copies = fit_rates(weighed, target).select(
        F.col("doc_id").alias("_id"), "_text_hash", F.floor(F.col("rate") + chance).cast("int").alias("_copies"))
    unusual = copies.where("_copies <> 1").distinct()
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash"))
    times = F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1)))
    return hashed.join(unusual, same, "left").withColumn("_copy", F.explode(times)).select(docs.columns)
