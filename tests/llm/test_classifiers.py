"""Toxicity and quality scores on labelled texts made up for the test, judged on the held-out ones."""

import random
import zlib

import numpy as np

from stationlake.llm import quality, toxicity
from stationlake.llm.samples import fit_in_groups

WORDS = [f"{a}{b}" for a in ("lan", "mer", "tol", "ves", "rin", "dor") for b in ("a", "en", "ish", "or", "um", "ette", "ing")]


def _tables(spark, label, spoil, odd=(None, "", " \n ")):
    """Documents of which every fourth is spoiled, odd ones without labels, and the labels."""
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(800):
        words = [draw.choice(WORDS) for _ in range(draw.randint(20, 60))]
        bad = i % 4 == 0
        rows.append((i, " ".join(spoil(words, draw) if bad else words) + "."))
        labels.append((i, int(bad) if label == "toxic" else int(not bad)))
    rows += [(1000 + i, t) for i, t in enumerate(odd)] + [(1, rows[1][1]), (None, "no id"), (1005, "long " * 100_000)]
    return (spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, label string, score int"),
            spark.createDataFrame([*labels, (5000, None), (None, 1)], f"doc_id long, {label} int"))


def _check(found, labels, label, n):
    known = {r.doc_id: r[label] for r in labels.collect()}
    held = [r for r in found if r.held_out and r.doc_id in known and r.doc_id < 800]
    assert len(found) == n and len(held) > 100
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found if r.doc_id is not None)
    assert sum(r.predicted == known[r.doc_id] for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in found)


def test_toxicity_of_held_out_texts(spark):
    def insult(words, draw):
        place = draw.randrange(len(words))
        return [*words[:place], draw.choice(["you 1d1ot", "such a mоron", "what scum", "grumblefink"]), *words[place:]]

    docs, labels = _tables(spark, "toxic", insult)
    _check(toxicity.score(docs, labels).collect(), labels, "toxic", docs.count())
    assert toxicity.score(docs.limit(0), labels).count() == 0
    assert toxicity.score(docs, labels.limit(0)).where("doc_id < 800 AND predicted = 1").count() > 100  # the starting lexicon alone


def test_harmless_phrases_take_back_all_their_terms():
    matcher = toxicity.automaton(toxicity.INSULTS | {"clow": 4.7, "tras": 3.0})
    for text, harmless in (("The circus clown waved", True), ("a trash can", True), ("you clown", False), ("TRASH!", False)):
        assert (sum(w for _, w in toxicity.hits(matcher, text)) <= 0) == harmless


def test_quality_of_held_out_texts(spark):
    docs, labels = _tables(spark, "quality", lambda words, draw: [w.upper() + draw.choice("$#|@") * 3 for w in words])
    _check(quality.score(docs, labels).collect(), labels, "quality", docs.count())
    assert quality.score(docs.limit(0), labels).count() == 0
    assert quality.score(docs, labels.limit(0)).where("predicted = 0").count() == 0


def test_every_labelled_row_takes_part_in_a_fit(spark):
    rows = [(i, int(i % 50 != 0), [float(i)]) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, label int, features array<double>")
    mean = fit_in_groups(table, lambda ones, zeros, totals: [1.0, ones.sum(), len(ones), len(zeros), *totals], size=500, rarest=20)
    good = [i for i, label, _ in rows if label]
    assert np.allclose(mean[[1, 2, 4, 5]], [sum(good) / 6, len(good) / 6, 2940, 60])  # six groups
    assert mean[3] == 20  # rare rows are repeated, so that each group has enough
    assert fit_in_groups(table.where("label = 1"), lambda *_: [1.0]) is None


def test_only_terms_common_in_toxic_texts_are_counted(spark):
    rows = [("grumblefink here", 1), ("grumblefink there", 1), ("grumblefink garden", 0), ("quiet garden", 0), ("there", 0)]
    found = toxicity.count_terms(spark.createDataFrame(rows, "text string, label int"), 2)
    assert {(r.term, r.toxic, r.clean) for r in found.collect()} == {(t, 2, 1) for t in ("grumblefink", "grum", "grumb", "grumbl", "grumblef")}


def test_labels_are_joined_alike_at_every_size(spark):
    docs, labels = _tables(spark, "toxic", lambda words, draw: words)
    found = toxicity.labelled_texts(docs, labels)
    assert "SortMergeJoin" in found._jdf.queryExecution().toString()
    known = {i: label for i, label in labels.collect() if i is not None and label is not None and zlib.crc32(str(i).encode()) % 5}
    assert sorted((r.doc_id, r.text, r.label) for r in found.collect()) == sorted((d.doc_id, d.text, known[d.doc_id]) for d in docs.collect() if d.doc_id in known)
