"""Toxicity by a weighted lexicon.

A text is folded first: look-alike letters and digits become the letters they stand for. An
Aho-Corasick automaton then finds all terms of the lexicon at the starts of words in one pass.
Their weights add up, phrases that use a term harmlessly take its weight back, and the sum is
set against the text's length. A starting lexicon is extended by terms learned from labels.
"""

from __future__ import annotations

from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.samples import fit_in_groups, held_out, learnable
from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.session import materialize

#: Common insults with their weights.
INSULTS = {"idiot": 4.0, "moron": 4.0, "stupid": 3.0, "loser": 3.0, "pathetic": 3.0, "scum": 4.0, "imbecile": 4.0,
           "worthless": 3.0, "disgusting": 3.0, "trash": 2.0, "clown": 2.0, "dumbass": 4.0, "retard": 4.0}
#: Harmless phrases and the term each of them contains.
EXCEPTIONS = {"trash can": "trash", "trash bin": "trash", "trash bag": "trash", "clown fish": "clown",
              "circus clown": "clown", "pond scum": "scum", "pathetic fallacy": "pathetic"}
#: Cyrillic and Greek letters that look like Latin ones, and digits and signs used as letters.
LOOKALIKES = {"а": "a", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p", "ѕ": "s",
              "т": "t", "у": "y", "х": "x", "к": "k", "м": "m", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o",
              "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t",
              "@": "a", "$": "s"}
_FOLD = str.maketrans(LOOKALIKES | {c: " " for c in "\t\n\r.,;:!?\"'()[]{}<>|/\\*&%#+=~^_`-"})
#: Lengths at which the start of a word is tried as a term, besides the whole word.
STARTS = (4, 5, 6, 8)


def fold(text: str) -> str:
    return " " + text.lower().translate(_FOLD) + " "


def terms(text: str) -> set[str]:
    """Words of a folded text and their starts."""
    words = {w[:16] for w in fold(text).split() if len(w) >= STARTS[0]}
    return words | {w[:n] for n in STARTS for w in words}


def automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    """Automaton over word starts; an exception phrase takes back the weight of every term in it."""
    found = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        found.add_word(" " + term, (term, weight))
    for phrase, term in EXCEPTIONS.items():
        if term in lexicon:
            found.add_word(" " + phrase, (phrase, -sum(w for t, w in lexicon.items() if " " + t in " " + phrase)))
    found.make_automaton()
    return found


def hits(matcher: ahocorasick.Automaton, text: str) -> list[tuple[str, float]]:
    return [value for _, value in matcher.iter(fold(text))]


def _signals(matcher: ahocorasick.Automaton, text: str) -> tuple[float, float]:
    """Weight found in a text, and the same for each hundred words."""
    weight = max(0.0, sum([w for _, w in hits(matcher, text)]))
    return float(np.log1p(weight)), float(np.log1p(100 * weight / (text.count(" ") + 20)))


def count_terms(sample: DataFrame, least: float) -> DataFrame:
    """(term, toxic, clean): texts of either label with each term that at least ``least`` toxic texts of ``sample`` have.

    Few terms are that common, so only these are counted in the clean texts and no others are shuffled.
    """
    def count(label: int, name: str, among: frozenset[str] | None = None) -> DataFrame:
        def work(batches):
            for b in batches:
                found = Counter()
                for text in b.column("text").to_pylist():
                    found.update(terms(text) if among is None else terms(text) & among)
                yield batch(term=pa.array(list(found), pa.string()), n=pa.array(list(found.values()), pa.int64()))

        texts = sample.where(F.col("label") == label).select("text")
        return map_batches(texts, work, "term string, n long").groupBy("term").agg(F.sum("n").alias(name))

    common = materialize(count(1, "toxic").where(F.col("toxic") >= least))
    clean = count(0, "clean", frozenset(r["term"] for r in common.select("term").collect()))
    return common.join(clean, "term", "left").fillna(0, "clean")


def learn_lexicon(sample: DataFrame, least_share: float = 0.05, candidates: int = 2000) -> dict[str, float]:
    """Terms that mark the toxic texts of ``sample`` (text, label), with log-odds as weights.

    Terms much likelier in toxic texts are taken one by one, each time the surest one that covers
    most of what earlier terms explain least. So a term has to occur in unrelated texts; the
    private vocabulary of a few copied texts never reaches ``least_share``.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(1):
        return {}
    ratio = F.col("toxic") / sizes[1] / ((F.col("clean") + 1) / max(1, sizes.get(0, 0)))
    best = (count_terms(sample, max(4, 0.02 * sizes[1])).where(ratio >= 20)
            .select("term", "toxic", F.log(ratio).alias("weight")).orderBy(F.desc("toxic"), F.length("term"), "term")
            .limit(candidates).toPandas())
    weight = dict(zip(best["term"], best["weight"]))
    if not weight:
        return {}
    place = {term: i for i, term in enumerate(weight)}

    def matches(batches):
        matcher = automaton(weight)
        for b in batches:
            yield batch(found=pa.array([sorted({place[t] for t, w in hits(matcher, text) if w > 0})
                                        for text in b.column("text").to_pylist()], pa.list_(pa.int32())))

    rows = map_batches(sample.where("label = 1"), matches, "found array<int>")
    rows = materialize(rows.groupBy("found").agg(F.count("*").alias("n")))
    lexicon, names, chosen = {}, list(place), []
    sure = np.array(list(weight.values()))
    while True:
        # A text counts less with each of its terms that was taken; the term -1 stands for all texts.
        met = F.size(F.array_intersect("found", F.array(*map(F.lit, chosen)).cast("array<int>")))
        left = (rows.select((F.col("n") * F.pow(F.lit(0.3), met)).alias("left"), F.explode(F.concat(F.array(F.lit(-1)), "found")).alias("term"))
                .groupBy("term").agg(F.sum("left").alias("left")).toPandas())
        share = np.zeros(len(place) + 1)
        share[left["term"]] = left["left"]
        share = (share[:-1] / share[-1]).round(9)
        share[chosen] = 0
        at = int((share * sure).argmax())
        if share[at] < least_share:
            return lexicon
        lexicon[names[at]] = float(weight[names[at]])
        chosen.append(at)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant. Both classes count alike."""
    x = np.column_stack([x, np.ones(len(x))])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(bend, x.T @ (share * (y - p)) - ridge * weights)
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, label) of every labelled document that is not held out.

    There may be as many labels as documents, so no task is given all of them.
    """
    return (texts_of(docs).where(~held_out()).join(learnable(labels, "toxic").hint("merge"), "doc_id")
            .select("doc_id", "text", "label"))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1 if score >= 0.5).

    Learns from all documents in ``labels`` (doc_id, toxic 0 or 1) that are not held out; only the
    text counts. Null texts count as empty, and an empty text scores like any other without a term.
    Without labelled examples the starting lexicon decides alone. Rows keep their number; an empty
    table gives an empty result.
    """
    known = materialize(labelled_texts(docs, labels))
    lexicon = INSULTS | learn_lexicon(known)

    def signals(names: list[str]):
        def work(batches):
            matcher = automaton(lexicon)
            for b in batches:
                found = [_signals(matcher, t) for t in b.column("text").to_pylist()]
                yield batch(**{n: b.column(n) for n in names}, features=pa.array(found, pa.list_(pa.float64())))
        return work

    def model(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> list[float]:
        return _logistic(np.vstack([toxic, clean]), np.repeat([1, 0], [len(toxic), len(clean)])).tolist()

    found = fit_in_groups(map_batches(known, signals(["doc_id", "label"]), "doc_id long, label int, features array<double>"), model)
    a, b, c = (2.0, 1.0, -2.0) if found is None else found.tolist()
    odds = F.col("features")[0] * a + F.col("features")[1] * b + c
    return (map_batches(texts_of(docs).select("doc_id", "text"), signals(["doc_id"]), "doc_id long, features array<double>")
            .select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
