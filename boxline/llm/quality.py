"""Document quality from two views that teach each other.

One classifier sees only the text, the other only what is known about the page
(source, language, length). In every round each labels the unlabelled documents
it is sure of, and both learn from them. A view's scores are calibrated on
labelled documents that it was not trained on, so a view that knows little is
never sure and teaches nothing. The final score weighs both calibrated views.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.llm.common import documents
from boxline.llm.words import hasher, spans, text_bytes
from boxline.sources.tables import read_table

PAGE_BUCKETS = 64
TEXT_FEATURES = 256 + 8
PAGE_FEATURES = 2 * PAGE_BUCKETS + 4
SCORES = "text double, page double, quality double"


def text_features(text: str | None) -> np.ndarray:
    """Byte shares and a few measures of repetition and shape; all from the whole text."""
    data = text_bytes(text)
    out = np.zeros(TEXT_FEATURES, np.float32)
    if not len(data):
        out[-1] = 1
        return out
    counts = np.bincount(data, minlength=256)
    out[:256] = np.sqrt(counts / len(data))
    first, last = spans(data)
    words = hasher(1).words(data, first, last)
    upper, letters = counts[65:91].sum(), counts[65:91].sum() + counts[97:123].sum()
    n = max(len(words), 1)
    out[256:263] = (upper / max(letters, 1), np.mean(words[1:] == words[:-1]) if len(words) > 1 else 0, len(np.unique(words)) / n,
                    len(data) / n / 20, counts[33:48].sum() / len(data) * 5, counts[10] / n * 5, math.log1p(n) / 10)
    return out


def page_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    out = np.zeros(PAGE_FEATURES, np.float32)
    for at, value in enumerate((source, lang)):
        if isinstance(value, str):
            data = text_bytes(value)
            out[at * PAGE_BUCKETS + int(hasher(3).words(data, np.array([0]), np.array([len(data)]))[0]) % PAGE_BUCKETS] = 1
        else:
            out[2 * PAGE_BUCKETS + at] = 1
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    out[-2:] = (math.log1p(n_chars) / 10, 0) if known else (0, 1)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one for a constant, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


def logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass(frozen=True)
class QualityModel:
    text: np.ndarray
    page: np.ndarray
    text_scale: np.ndarray
    page_scale: np.ndarray
    both: np.ndarray

    def scores(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Columns: the calibrated text view, the calibrated page view and both together."""
        t, p = logits(text, self.text), logits(page, self.page)
        return np.stack([sigmoid(logits(t[:, None], self.text_scale)), sigmoid(logits(p[:, None], self.page_scale)),
                         sigmoid(logits(np.stack([t, p], 1), self.both))], 1)


def co_train(text: np.ndarray, page: np.ndarray, labels: np.ndarray, held_out: np.ndarray,
             rounds: int = 4, sure: float = 0.97) -> QualityModel:
    """Train both views. ``labels``: 1 good, 0 poor, -1 unknown; ``held_out`` rows only calibrate."""
    known = labels >= 0
    taught = np.where(known & ~held_out, labels, -1)
    exam = known & held_out
    for turn in range(rounds + 1):
        use = taught >= 0
        t, p = logistic(text[use], taught[use], 0.05), logistic(page[use], taught[use], 1.0)
        lt, lp = logits(text, t), logits(page, p)
        ct, cp = logistic(lt[exam, None], labels[exam], 0.1), logistic(lp[exam, None], labels[exam], 0.1)
        if turn < rounds:
            free = ~known & (taught < 0)
            st, sp = sigmoid(logits(lt[:, None], ct)), sigmoid(logits(lp[:, None], cp))
            good, poor = np.maximum(st, sp) > sure, np.minimum(st, sp) < 1 - sure
            taught[free & good & ~poor] = 1
            taught[free & poor & ~good] = 0
    return QualityModel(t, p, ct, cp, logistic(np.stack([lt, lp], 1)[exam], labels[exam], 0.1))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel | None:
    """Train on at most about ``sample`` labelled and as many other documents.

    Both are chosen by a hash of the id, so they are spread over the whole table.
    Labels that are null, conflicting or without a document are left out. Returns
    None if there are fewer than ten of either kind.
    """
    # A document labelled twice counts once, if the labels agree.
    agreed = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", "quality"))
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)  # bounded, so it can be broadcast
    share = min(1.0, sample / max(docs.count(), 1))
    columns = docs.select("doc_id", "text", "source", "lang", "n_chars")
    labelled = columns.join(F.broadcast(chosen), "doc_id")
    others = (columns.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))
              .join(F.broadcast(chosen), "doc_id", "left_anti").withColumn("quality", F.lit(-1)))

    @F.pandas_udf("array<float>")
    def measured(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        return pd.Series([np.append(text_features(t), page_features(s, g, n)) for t, s, g, n in zip(text, source, lang, n_chars)])

    rows = labelled.unionByName(others).select("doc_id", "quality", measured("text", "source", "lang", "n_chars").alias("x")).toArrow()
    y = rows["quality"].to_numpy().astype(int)
    if min((y == 0).sum(), (y == 1).sum()) < 10:
        return None
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
    order = np.lexsort((x[:, 0], rows["doc_id"].to_numpy()))  # the same model whatever the order of arrival
    x, y = x[order], y[order]
    return co_train(x[:, :TEXT_FEATURES], x[:, TEXT_FEATURES:], y, np.random.default_rng(0).random(len(y)) < 1 / 3)


def quality_scores(model: QualityModel) -> Column:
    """A struct of scores from 0 to 1 for the columns text, source, lang and n_chars."""

    @F.pandas_udf(SCORES)
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        found = [(text_features(t), page_features(s, g, n)) for t, s, g, n in zip(text, source, lang, n_chars)]
        if not found:
            return pd.DataFrame({"text": [], "page": [], "quality": []}, dtype=float)
        t, p = map(np.stack, zip(*found))
        return pd.DataFrame(model.scores(t, p), columns=["text", "page", "quality"])

    return score("text", "source", "lang", F.col("n_chars").cast("double"))


def score_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``text_score``, ``page_score``, ``quality`` and ``kept`` to every row of ``docs``.

    Columns of those names are replaced, all others stay. Nulls are features of
    their own, and an empty text is scored like any other. ``kept`` is whether
    ``quality`` reaches ``least``. Without enough labels nothing can be judged: all
    scores are null and every row is kept.
    """
    model = fit(docs, labels)
    found = quality_scores(model) if model else F.lit(None).cast(f"struct<{SCORES.replace(' ', ':')}>".replace(",:", ","))
    return (docs.withColumn("quality", found).withColumn("text_score", F.col("quality.text"))
            .withColumn("page_score", F.col("quality.page")).withColumn("quality", F.col("quality.quality"))
            .withColumn("kept", F.coalesce(F.col("quality") >= least, F.lit(True))))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are good enough, with their columns unchanged."""
    model = fit(docs, labels)
    return docs.where(quality_scores(model)["quality"] >= least) if model else docs


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by its text, by its page and by both."""
    scored = score_documents(documents(spark, base_dir), read_table(spark, base_dir, "labels"))
    return scored.select("doc_id", "text_score", "page_score", "quality", "kept")
