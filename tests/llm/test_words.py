"""The cache of encoded words, and cutting made-up texts into words."""

import random

import pyarrow as pa

from stationlake.llm.words import WordCache, cut


def test_cache_is_bounded_by_bytes_and_keeps_no_long_words():
    asked = []
    cache = WordCache(lambda words: [asked.append(w) or w.encode() for w in words], limit=20_000)
    for i in range(50):  # texts without spaces among ordinary words
        words = [f"{i}{'x' * 50_000}", *(f"word{i}-{j}" for j in range(40)), "again"]
        assert cache(words) == [w.encode() for w in words]
    held = {**cache.seen, **cache.old}
    assert max(map(len, held)) <= WordCache.LONGEST and len(held) * WordCache.ENTRY <= 2 * cache.limit
    assert asked.count("again") == 1


def test_many_new_words_are_encoded_in_groups():
    groups = []
    WordCache(lambda words: groups.append(len(words)) or words)([str(i) for i in range(10_000)])
    assert max(groups) <= WordCache.TOGETHER and sum(groups) == 10_000


def test_pieces_spell_the_texts():
    draw = random.Random(4)
    texts = ["", " ", "a", " a", "a  b", "end "] + ["".join(draw.choice("ab \n é") for _ in range(30)) for _ in range(50)]
    pieces, codes, starts = cut(pa.array(texts), ("<end>",))
    assert ["".join(pieces[c] for c in codes[i:j]) for i, j in zip(starts, starts[1:])] == texts
    assert {pieces[c] for c in codes} == set(pieces)
