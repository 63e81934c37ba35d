"""Passages of whole words that an earlier document has too, found in suffix trees of bounded size.

Every word of a document starts a suffix, and suffixes that agree in their first words, as many as
a passage needs, lie below one deep node of a suffix tree. The tree is built in parts. Each suffix
belongs to the part of its anchor, the four words with the smallest checksum among its first ones,
so suffixes below one deep node always meet. Neighbouring suffixes mostly share their anchor and
stay together as one block. Blocks that are equal from end to end need no tree: the one of the first
document stands for all. Only where different blocks meet are their suffixes sorted, word by word. A
part with very many different blocks is divided further by longer prefixes: all words that a
passage needs.
"""

from __future__ import annotations

import re
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches, texts_of
from stationlake.session import materialize

ANCHOR = 4
#: Texts are read so many bytes at a time, and so many words are worked on together.
PART_BYTES, TOGETHER = 1 << 20, 1 << 19
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Multipliers of a block's suffixes; a block has fewer than there are words in a passage.
_WEIGHTS = np.random.default_rng(5).integers(0, 1 << 63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
_NEVER = (1 << 63) - 1


def _parts(text: bytes, words: int):
    """(number of the first word, words) of parts of a text; each suffix of ``words`` words is whole in one."""
    begin, first, held = 0, 0, []
    while begin < len(text):
        gap = _GAP.search(text, begin + PART_BYTES)
        end = gap.start() if gap else len(text)
        held += text[begin:end].split()
        yield first, held
        first, held, begin = first + max(0, len(held) - words + 1), held[-words + 1:], end


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _windows(codes: np.ndarray, length: int) -> np.ndarray:
    """Checksum of each ``length`` neighbouring values."""
    n = max(0, len(codes) - length + 1)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = found * _BASE + codes[i:i + n]
    return found


def _blocks(parts: list[tuple], words: int) -> pa.RecordBatch:
    """Blocks of suffixes with their anchor and contents; ``parts`` has (doc, row, number of the first word, words).

    Of equal blocks only the first document's goes on. Those of later documents are ``gone``
    already, and a document's own repeats share the result of the first one.
    """
    sizes = [len(p[3]) for p in parts]
    doc, row, first = (np.repeat(np.array([p[i] for p in parts], np.int64), sizes) for i in range(3))
    part = np.repeat(np.arange(len(parts)), sizes)
    codes = _codes([w for p in parts for w in p[3]])
    whole = _windows(codes, words)
    suffix = np.flatnonzero(part[:len(whole)] == part[words - 1:]) if len(whole) else np.zeros(0, np.int64)
    if not len(suffix):
        return None
    grams = _windows(codes, ANCHOR)
    anchor = np.lib.stride_tricks.sliding_window_view(grams, words - ANCHOR + 1)[suffix].argmin(axis=1) + suffix
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (part[suffix[1:]] != part[suffix[:-1]])]))
    size = np.diff(np.append(begins, len(suffix)))
    inside = np.arange(len(suffix)) - np.repeat(begins, size)
    content = np.add.reduceat(whole[suffix] * _WEIGHTS[inside], begins)
    at, key = suffix[begins], grams[anchor[begins]]
    start = at - np.concatenate([[0], np.cumsum(sizes)])[part[at]] + first[at]
    order = np.lexsort([start, row[at], doc[at], content])
    same = np.concatenate([[False], content[order][1:] == content[order][:-1]])
    lead = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    gone = doc[at][order] > doc[at][order][lead]
    repeated = np.concatenate([[False], same[1:] & (row[at][order][1:] == row[at][order][:-1]) & (doc[at][order][1:] == doc[at][order][:-1])])
    order, gone = order[~repeated], gone[~repeated]
    at = at[order]
    return batch(doc=doc[at], row=row[at], start=start[order], size=size[order].astype(np.int32),
                 anchor=np.where(gone, row[at], key[order].view(np.int64)), content=content[order].view(np.int64), gone=gone)


def _block_rows(words: int):
    def work(batches):
        held, n = [], 0
        for b in batches:
            for doc, row, text in zip(b.column("doc").to_pylist(), b.column("row").to_pylist(), b.column("text").cast(pa.binary())):
                for first, part in _parts(text.as_buffer().to_pybytes(), words):
                    held.append((doc, row, first, part))
                    n += len(part)
                    if n >= TOGETHER:
                        if (found := _blocks(held, words)) is not None:
                            yield found
                        held, n = [], 0
        if held and (found := _blocks(held, words)) is not None:
            yield found

    return work


def _meet(most: int):
    """Where blocks meet under one anchor: those of later documents that equal an earlier one, and those to compare.

    Blocks come ordered by anchor, content and document. What is decided is not held until its
    anchor is complete.
    """
    names = ("anchor", "content", "doc", "row", "start", "size")

    def decided(rows: np.ndarray, complete: bool):
        """Blocks that equal an earlier document's; the others; and whether these have to be compared, and how."""
        anchor, content, doc = rows[:3]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])[:len(anchor)]
        lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        gone = doc > doc[lead]
        left, kinds = rows[:, ~gone], new[~gone]
        if not complete:
            return rows[:, gone], left, None
        group = np.cumsum(np.concatenate([[True], left[0, 1:] != left[0, :-1]])[:left.shape[1]]) - 1
        return rows[:, gone], left, np.bincount(group, weights=kinds, minlength=1)[group] if len(group) else group

    def result(rows: np.ndarray, spread) -> pa.RecordBatch:
        columns = dict(zip(names, rows))
        return batch(doc=columns["doc"], row=columns["row"], start=columns["start"], size=columns["size"].astype(np.int32),
                     anchor=columns["anchor"], spread=spread)

    def work(batches):
        rest = np.zeros((len(names), 0), np.int64)
        for b in batches:
            rows = np.stack([b.column(n).to_numpy().astype(np.int64) for n in names])
            known = b.column("gone").to_numpy(zero_copy_only=False)
            yield result(rows[:, known], pa.nulls(int(known.sum()), pa.bool_()))
            rows = np.concatenate([rest, rows[:, ~known]], axis=1)
            if not rows.shape[1]:
                continue
            open_from = np.searchsorted(rows[0], rows[0, -1])
            gone, left, kinds = decided(rows[:, :open_from], True)
            yield result(gone, pa.nulls(gone.shape[1], pa.bool_()))
            yield result(left[:, kinds > 1], kinds[kinds > 1] > most)
            gone, rest, _ = decided(rows[:, open_from:], False)
            yield result(gone, pa.nulls(gone.shape[1], pa.bool_()))
        gone, left, kinds = decided(rest, True)
        yield result(left[:, kinds > 1], kinds[kinds > 1] > most)

    return work


def _asked_words(words: int):
    """The words of each block that is asked for, or of each of its suffixes where its part is divided further."""
    def work(batches):
        for b in batches:
            rows = []
            for doc, row, text, asked in zip(*(b.column(c).to_pylist() for c in ("doc", "row", "text", "asked"))):
                own = text.encode().split()
                for x in asked:
                    start, size = x["start"], x["size"]
                    if x["spread"]:
                        rows += [(doc, row, s, None, b" ".join(own[s:s + words])) for s in range(start, start + size)]
                    else:
                        rows.append((doc, row, start, x["anchor"], b" ".join(own[start:start + size + words - 1])))
            yield _typed(rows, ("doc", "row", "start", "anchor", "words"), pa.binary())

    return work


def _typed(rows: list[tuple], names: tuple[str, ...], last: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * len(names)
    return batch(**{n: pa.array(c, last if n == names[-1] else pa.int64()) for n, c in zip(names, columns)})


def _trees(words: int):
    """Suffixes below a deep node that an earlier document has too; blocks come ordered by anchor."""
    def below(blocks):
        suffixes = sorted((part[i:i + words], doc, row, start + i) for doc, row, start, part in blocks for i in range(len(part) - words + 1))
        for _, node in groupby(suffixes, key=itemgetter(0)):
            earliest = None
            for _, doc, row, start in node:
                earliest = doc if earliest is None else earliest
                if doc > earliest:
                    yield doc, row, start, 1

    def work(batches):
        anchor, held = None, []
        for b in batches:
            found = []
            for own, doc, row, start, text in zip(*(b.column(c).to_pylist() for c in ("anchor", "doc", "row", "start", "words"))):
                if own != anchor:
                    found += below(held)
                    anchor, held = own, []
                held.append((doc, row, start, text.split()))
            yield _typed(found, ("doc", "row", "start", "size"), pa.int32())
        yield _typed(list(below(held)), ("doc", "row", "start", "size"), pa.int32())

    return work


def earlier_passages(texts: DataFrame, words: int, most: int = 4096) -> DataFrame:
    """(doc, row, start, size): suffixes whose first ``words`` words an earlier document has too.

    ``texts`` has (doc, row, text); of two documents the one with the smaller ``doc`` is earlier.
    The suffixes are ``size`` neighbouring ones from word ``start`` on. A passage that one document
    has several times is given once. Parts in which more than ``most`` different blocks meet are
    divided by longer prefixes.
    """
    blocks = map_batches(texts, _block_rows(words), "doc long, row long, start long, size int, anchor long, content long, gone boolean")
    met = materialize(map_batches(blocks.repartition("anchor").sortWithinPartitions("anchor", "content", "doc"), _meet(most),
                                  "doc long, row long, start long, size int, anchor long, spread boolean"))
    asked = (met.where("spread IS NOT NULL").groupBy("doc", "row")
             .agg(F.collect_list(F.struct("start", "size", "anchor", "spread")).alias("asked")))
    third = materialize(map_batches(texts.join(asked, ["doc", "row"]), _asked_words(words),
                                    "doc long, row long, start long, anchor long, words binary"))
    trees = map_batches(third.where("anchor IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor"), _trees(words),
                        "doc long, row long, start long, size int")
    single = third.where("anchor IS NULL").drop("anchor")
    earliest = single.groupBy("words").agg(F.min("doc").alias("earliest"))
    divided = (single.join(earliest, "words").where("doc > earliest").select("doc", "row", "start", F.lit(1).alias("size")))
    return met.where("spread IS NULL").select("doc", "row", "start", "size").unionByName(trees).unionByName(divided)


def remove_earlier_passages(docs: DataFrame, words: int) -> DataFrame:
    """Every document without the passages of ``words`` words that a document with a smaller doc_id has too.

    Words are what ASCII white space leaves between it. All passages are judged on the input, and
    the first document that has one keeps it. Returns per row of ``docs`` (doc_id, text): doc_id,
    row (see ``texts_of``), n_words, n_removed and kept (the other words, joined by one space).
    Null and empty texts have no words, a null id counts as larger than any other, rows that share
    an id take nothing from each other, and an empty table gives an empty result.
    """
    texts = texts_of(docs).select("doc_id", F.coalesce("doc_id", F.lit(_NEVER)).alias("doc"), "row", "text")
    found = (earlier_passages(texts.select("doc", "row", "text"), words).groupBy("doc", "row")
             .agg(F.collect_list(F.struct("start", "size")).alias("found")))

    def work(batches):
        for b in batches:
            rows = []
            for text, spans in zip(b.column("text").to_pylist(), b.column("found").to_pylist()):
                own = text.encode().split()
                gone = 0
                if spans:
                    whole, covered = _windows(_codes(own), words), np.zeros(len(own) + 1, np.int64)
                    starts = np.concatenate([np.arange(s["start"], s["start"] + s["size"]) for s in spans])
                    again = np.flatnonzero(np.isin(whole, whole[starts]))
                    covered[again] += 1
                    covered[again + words] -= 1
                    left = np.cumsum(covered[:-1]) == 0
                    gone = len(own) - int(left.sum())
                    own = [own[i] for i in np.flatnonzero(left)]
                rows.append((len(own) + gone, gone, b" ".join(own).decode()))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield batch(doc_id=b.column("doc_id"), row=b.column("row"), n_words=pa.array(n, pa.int64()),
                        n_removed=pa.array(removed, pa.int64()), kept=pa.array(kept, pa.string()))

    return map_batches(texts.join(found, ["doc", "row"], "left"), work,
                       "doc_id long, row long, n_words long, n_removed long, kept string")
