"""Document quality as a ranking learned from pairs.

Under the Bradley-Terry model the odds that one document is better than another depend on the
difference of their scores. Scores are linear in a few features of the text, so the model is
fitted by logistic loss on feature differences of (better, worse) pairs.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.samples import fit_in_groups, held_out, learnable
from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.session import materialize

FEATURES = ("symbols", "bars", "upper case", "digits", "word repeated at once", "marks after words", "word length")
#: Class of each byte: letters and other text, symbols, bars, capitals, digits, sentence marks, white space.
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b"#$%&*+/<=>@\\^_`{}~")] = 1
_CLASS[list(b"|")] = 2
_CLASS[list(range(65, 91))] = 3
_CLASS[list(range(48, 58))] = 4
_CLASS[list(b"!?.,;:")] = 5
_CLASS[list(b" \t\n\v\f\r")] = 6


def features(text: bytes) -> list[float]:
    """Shares of a text's characters and words, as ``FEATURES`` names them.

    A few imagined clean words are added to each share, so that a short text has no extreme one.
    """
    n = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=7).tolist()
    words = text.split()
    chars, count = len(text) - n[6] + 50, len(words) + 10
    repeated = sum(map(eq, words, words[1:]))
    return [n[1] / chars, n[2] / count, n[3] / chars, n[4] / chars, repeated / count, n[5] / count, chars / count / 10]


def _with_features(texts: DataFrame, other: str) -> DataFrame:
    """``texts`` with the features in place of the text; ``other`` lists the other columns with their types."""
    names = [column.split()[0] for column in other.split(", ")]

    def work(batches):
        for b in batches:
            rows = [features(t.as_buffer().to_pybytes()) for t in b.column("text").cast(pa.binary())]
            yield batch(**{n: b.column(n) for n in names}, features=pa.array(rows, pa.list_(pa.float64())))

    return map_batches(texts.select(*names, "text"), work, f"{other}, features array<double>")


def fit(better: np.ndarray, worse: np.ndarray, totals: tuple[int, int], pairs: int = 50_000,
        ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of the features and the score that separates the two groups.

    ``better`` and ``worse`` have a row per document and stand for as many documents as ``totals``
    says. Each pair takes one of either in random order, all before any comes again. The threshold is
    the quantile of all the documents' scores that corresponds to the share of worse ones.
    """
    weights = np.zeros(better.shape[1])
    if not len(better) or not len(worse):
        return weights, -1.0
    scale = np.vstack([better, worse]).std(axis=0) + 1e-6
    draw = np.random.default_rng(7)
    pairs = max(pairs, len(better), len(worse))
    first, second = (np.concatenate([draw.permutation(n) for _ in range(-(-pairs // n))])[:pairs] for n in (len(better), len(worse)))
    gaps = (better[first] - worse[second]) / scale
    for _ in range(15):  # Newton steps
        wrong = 1 / (1 + np.exp(gaps @ weights))
        slope = gaps.T @ wrong / pairs - ridge * weights
        bend = (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps / pairs + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    weights = weights / scale
    scores = np.concatenate([better @ weights, worse @ weights])
    stands_for = np.repeat([totals[0] / len(better), totals[1] / len(worse)], [len(better), len(worse)])
    order = np.argsort(scores)
    last = np.searchsorted(np.cumsum(stands_for[order]), totals[1] * (1 - 1e-9))
    return weights, float(scores[order][last:last + 2].mean())


def score(docs: DataFrame, labels: DataFrame, cut: float = 0.3) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1 if score >= ``cut``), row.

    Learns from all documents in ``labels`` (doc_id, quality 0 or 1) that are not held out; only the
    text counts. The ranking's threshold has score ``cut``. Null texts count as empty, and an empty
    text scores like a clean one. Without examples of both labels all documents pass. Rows keep
    their number; an empty table gives an empty result.
    """
    rated = materialize(_with_features(texts_of(docs), "doc_id long, row long"))
    known = rated.join(learnable(labels, "quality"), "doc_id").select("doc_id", "label", "features")

    def model(better: np.ndarray, worse: np.ndarray, totals: tuple[int, int]) -> list[float]:
        weights, threshold = fit(better, worse, totals)
        return [*weights.tolist(), threshold]

    found = fit_in_groups(known, model)
    *weights, threshold = [0.0] * len(FEATURES) + [-1.0] if found is None else found.tolist()
    rank = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
    odds = rank - threshold + float(np.log(cut / (1 - cut)))
    return (rated.select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-odds))).alias("score"), "row")
            .select("doc_id", "held_out", "score", (F.col("score") >= cut).cast("int").alias("predicted"), "row"))
