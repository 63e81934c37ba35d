"""Corpus operators on small made-up documents with odd rows: nulls, empty texts, repeated rows, other columns."""

import os

import numpy as np
import pytest
import tiktoken

from stationlake.llm import bpe, exact_dedup, packing, repeats, simhash, token_counts, token_files, vectors
from stationlake.llm.tokenizer import SPLIT_PATTERN, load, read_ranks, read_text, tokenizer_file

PASSAGE = " ".join(f"word{i}" for i in range(80))
TEXTS = [None, "", "a  b\nc", "a b c", "a b c", f"one {PASSAGE} end", f"two é {PASSAGE} fin", "x <|endoftext|>  y\n\n z"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "row") for i, t in enumerate(TEXTS)] + [(3, "a b c", "row"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string")


def test_exact_duplicates_keep_one_row_of_equal_texts(docs):
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {(r.doc_id, r.keep_id, r.group_size) for r in found}
    assert {(0, 0, 2), (1, 0, 2), (2, 2, 4), (3, 2, 4), (4, 2, 4), (None, None, 1)} <= groups
    assert sum(r.kept for r in found) == 6


def test_repeats_match_brute_force(docs):
    length = 400
    texts = [(t or "").encode() for t in TEXTS]
    starts = [t[i:i + length] for t in texts for i in range(len(t) - length + 1)]
    for r in repeats.remove_repeats(docs.where("doc_id IS NOT NULL"), length).collect():
        text, gone = texts[r.doc_id], set()
        for i in range(len(text) - length + 1):
            if starts.count(text[i:i + length]) > 1:
                gone |= set(range(i, i + length))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert r.n_removed == len(gone)


def test_linked_fingerprints_match_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 40).tolist()
    fps = sorted({b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in draw.integers(0, 63, (6, 2))} | set(base))
    for limit in (20_000, 3):  # the second one splits groups further, and deals out what is still large
        pairs = [(r.a, r.b) for r in simhash.linked(spark.createDataFrame([(f,) for f in fps], "fp long"), 4, limit).collect()]
        assert _groups(fps, pairs) == _groups(fps, [(a, b) for a in fps for b in fps if (a ^ b).bit_count() <= 4])


def _groups(nodes, pairs):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_tokens_round_trip_and_counts(docs, spark, scratch, tokenizers_dir):
    ranks, english = (tokenizer_file(n, tokenizers_dir) for n in ("byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"))
    assert sorted(r.text for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()) == sorted(
        (r.text or "") for r in docs.collect())
    library = load(read_text(english))
    known = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    counts = token_counts.token_counts(docs, english).where("doc_id IS NOT NULL").collect()
    assert all(r.n_tokens == known[r.doc_id] for r in counts)
    token_files.write_token_files(docs, english, f"{scratch}/ids", 2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert len(rows) == docs.count() and all(r.ids[-1] == 2 for r in rows)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_transducer_matches_plain_merging(tokenizers_dir):
    draw = np.random.default_rng(5)
    letters = [c.encode() for c in "aetnshr  .é日0"] + [b"\xff"]
    for states in (100_000, 50):  # with few states kept, most are worked out again
        transducer = bpe.Transducer(read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers_dir)), states)
        for size in draw.integers(0, 40, 400):
            piece = b"".join(letters[i] for i in draw.integers(0, len(letters), size))
            assert transducer.encode(piece) == transducer.merge(piece)


def test_long_pieces_are_emitted_in_parts(tokenizers_dir):
    ranks = read_ranks(os.path.join(tokenizers_dir, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    transducer = bpe.Transducer(ranks, max_states=500)
    for piece in ("a" * 9001, "interestingly" * 900, "größtenteils" * 800, "=-" * 5000):
        assert transducer.encode(piece.encode()) == library.encode_ordinary(piece)


def test_packing_keeps_every_token(spark):
    counts = spark.createDataFrame([(1, 9000), (2, 0), (3, None), (4, 500), (4, 500)], "doc_id long, n_tokens long")
    rows = packing.pack(counts).collect()
    assert sum(r.piece_tokens for r in rows) == 10_000 and all(r.filled <= r.capacity for r in rows)


def test_packing_a_table_of_empty_texts(spark):
    rows = packing.pack(spark.createDataFrame([(1, 0), (2, None), (3, 0)], "doc_id long, n_tokens long")).collect()
    assert sorted((r.doc_id, r.piece_tokens, r.filled) for r in rows) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]


def test_vectors_link_only_when_usable_and_near(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [1.0, 0.0])]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (2, 1), 2: (2, 1), 7: (2, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5), 6: (0, 6)}


def test_near_copies_that_outnumber_a_leaf_are_all_linked(spark):
    draw = np.random.default_rng(8)
    sizes = (700, 250, 60)  # made-up vectors: groups of near copies among unrelated ones
    rows = [draw.standard_normal((1000, 32))]
    rows += [draw.standard_normal(32) + 0.28 * draw.standard_normal((size, 32)) for size in sizes]
    made = np.concatenate(rows)
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    table = spark.createDataFrame(list(enumerate(made.tolist())), "vec_id long, embedding array<double>")
    for sample in (20_000, 400):
        found = vectors.near_duplicates(table, 0.9, leaf=100, sample=sample, part_bytes=60_000).collect()
        links = np.array([r.n_links for r in sorted(found, key=lambda r: r.vec_id)])
        assert (links <= near.sum(axis=1) - 1).all()
        dense = slice(1000, 1950)
        assert (links[dense] == near.sum(axis=1)[dense] - 1).all()
        assert links.sum() >= 0.99 * (near.sum() - len(near))


def test_empty_table(docs):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert repeats.remove_repeats(none, 400).count() == 0
    assert simhash.near_duplicates(none, 4, 4).count() == 0


def test_frequent_words_are_those_of_all_texts(spark):
    rows = [(i, "start" + f" w{i}" * 3 + " common" * (i % 2)) for i in range(3000)] + [(3000, "x" + " once" * 4000)]
    found = token_counts.frequent_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), (), 3)
    assert found == [" once", "start", " common"]
