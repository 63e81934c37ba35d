"""Word collocations, counted by weighted automata.

The phrases of a shard of texts form an acyclic automaton: its arcs are words, a path from the start
spells a phrase, and the weight of a state is how often its phrase occurs. Sorted phrases build
it step by step, since each differs from the one before only from some word on. Shards' automata
are cut by the range that their first two words fall into, each range's parts are united in one
task, and weights of equal paths add up. The weights of a phrase's parts are looked up by joining
the united automata with themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.texts import batch, map_batches
from stationlake.session import materialize

#: Words of the longest phrase.
LONGEST = 5
_TO_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 10)
#: Stands between pieces; no word can hold a full stop.
_BREAK = b" . "


class _Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word):
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _words(b: pa.RecordBatch):
    """(language, distinct words, word numbers in turn) for each language of a batch; number 0 stands between pieces."""
    languages = b.column("lang").dictionary_encode()
    texts = b.column("text").cast(pa.binary())
    for i, lang in enumerate(languages.dictionary.to_pylist()):
        own = texts.filter(pa.array(languages.indices.to_numpy() == i)).to_pylist()
        tokens = b"\n".join(own).translate(_TO_PIECES).replace(b"\n", _BREAK).split(b" ")
        numbers = _Numbers({b".": 0, b"": 1})
        codes = numbers.of(tokens)
        yield lang, list(numbers), codes[codes != 1]


def _automaton(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct paths in order, how many words each shares with the one before, and their summed weights.

    ``paths`` has a row for each place in a phrase and a column for each path; 0 is no word.
    """
    bits = int(paths.max(initial=1)).bit_length()
    each, keys = 63 // bits, []
    for i in range(0, LONGEST, each):
        keys.append(np.zeros(paths.shape[1], np.int64))
        for words in paths[i:i + each]:
            keys[-1] = keys[-1] << bits | words
    order = np.lexsort(keys[::-1])
    paths, shared = paths[:, order], np.zeros(len(order), np.int8)
    same = np.ones(max(0, len(order) - 1), bool)
    for words in paths:
        same &= words[1:] == words[:-1]
        shared[1:] += same
    new = np.flatnonzero(shared < LONGEST)
    return paths[:, new], shared[new], np.add.reduceat(weights[order], new) if len(new) else weights


def _parts(ranges: int):
    """Builds the automaton of each batch and language, and cuts it by ranges of its first two words.

    One-word phrases are paths of their own.
    """
    def work(batches):
        for b in batches:
            for lang, words, codes in _words(b):
                counts = np.bincount(codes, minlength=len(words))
                single = np.zeros((LONGEST, len(words) - 2), np.int32)
                single[0] = np.arange(2, len(words))
                padded = np.concatenate([codes, np.zeros(LONGEST, np.int32)])
                paths = np.stack([padded[i:i + len(codes)] for i in range(LONGEST)])
                for i in range(1, LONGEST):
                    paths[i] *= paths[i - 1] > 0
                paths = np.concatenate([single, paths[:, paths[1] > 0]], axis=1)
                paths, _, weights = _automaton(paths, np.concatenate([counts[2:], np.ones(paths.shape[1] - single.shape[1], np.int64)]))
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                hashes[0] = 0
                mixed = (hashes[paths[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[paths[1]]) >> np.uint64(32)
                place = (mixed * np.uint64(ranges) >> np.uint64(32)).astype(np.min_scalar_type(ranges))
                order = np.argsort(place, kind="stable")
                edges = np.searchsorted(place[order], np.arange(ranges + 1))
                yield from _cut(lang, words, paths[:, order], weights[order], edges)

    return work


def _cut(lang: str, words: list[bytes], paths: np.ndarray, weights: np.ndarray, edges: np.ndarray):
    """One row per range: its words, and the arcs and weights of its part of the automaton."""
    pack, rows, used, number = zstandard.ZstdCompressor(1).compress, [], np.zeros(len(words), bool), np.zeros(len(words), np.uint32)
    for i in np.flatnonzero(np.diff(edges)):
        part = paths[:, edges[i]:edges[i + 1]]
        same = np.concatenate([[False], np.ones(part.shape[1] - 1, bool)])
        new = np.empty(part.shape, bool)
        for at, own in enumerate(part):
            same[1:] &= own[1:] == own[:-1]
            new[at] = ~same & (own > 0)
        arcs = part.T[new.T]
        used[arcs] = True
        own = np.flatnonzero(used)
        used[own], number[own] = False, np.arange(len(own))
        shape = (part > 0).sum(axis=0) << 4 | new.sum(axis=0)
        rows.append((int(i), pack(b" ".join([words[w] for w in own])), pack(shape.astype(np.uint8)),
                     pack(number[arcs].astype(np.min_scalar_type(len(own)))), pack(weights[edges[i]:edges[i + 1]].astype(np.uint32))))
        if len(rows) == 1000:
            yield _part_batch(lang, rows)
            rows = []
    if rows:
        yield _part_batch(lang, rows)


def _part_batch(lang: str, rows: list[tuple]) -> pa.RecordBatch:
    place, *packed = zip(*rows)
    return batch(lang=[lang] * len(rows), range=pa.array(place, pa.int32()),
                 **{n: pa.array(c, pa.binary()) for n, c in zip(("words", "shape", "arcs", "weights"), packed)})


def _paths(length: np.ndarray, new: np.ndarray, arcs: np.ndarray) -> np.ndarray:
    """The paths of an automaton: each ends with ``new`` words of its own and takes those before from the path before."""
    depth = np.arange(LONGEST)
    own = (depth >= (length - new)[:, None]) & (depth < length[:, None])
    paths = np.zeros(own.shape, np.int32)
    paths[own] = arcs
    at = np.where(depth >= (length - new)[:, None], np.arange(len(length))[:, None], 0)
    return paths[np.maximum.accumulate(at, axis=0), depth].T


def _united(least: int):
    """Unites the parts that reach a task: phrases with a weight of ``least`` or more, and the sum of all one-word phrases."""
    def work(batches):
        unpack, parts, numbers = zstandard.ZstdDecompressor().decompress, {}, _Numbers({b"": 0})
        for b in batches:
            for lang, *packed in zip(*(b.column(c).to_pylist() for c in ("lang", "words", "shape", "arcs", "weights"))):
                words, shape, arcs, weights = map(unpack, packed)
                own = numbers.of(words.split(b" "))
                shape = np.frombuffer(shape, np.uint8).astype(np.int64)
                paths = _paths(shape >> 4, shape & 15, own[np.frombuffer(arcs, np.min_scalar_type(len(own)))])
                parts.setdefault(lang, []).append((paths, np.frombuffer(weights, np.uint32)))
        names = list(numbers)
        for lang, held in parts.items():
            paths, shared, weights = _automaton(np.concatenate([p for p, _ in held], axis=1), np.concatenate([w for _, w in held]).astype(np.int64))
            held.clear()
            yield _found(lang, [None], 0, weights[paths[1] == 0].sum(keepdims=True))
            for words in range(1, LONGEST + 1):
                start = np.flatnonzero(shared < words)
                total = np.add.reduceat(weights, start)
                often = (total >= least) & (paths[words - 1, start] > 0)
                if words == 1:  # longer phrases with this first word may lie in other ranges
                    total = weights[start]
                    often = (total >= least) & (paths[1, start] == 0)
                phrases = [b" ".join([names[w] for w in path]).decode() for path in paths[:words, start[often]].T.tolist()]
                yield _found(lang, phrases, words, total[often])

    return work


def _found(lang: str, phrases: list, words: int, n: np.ndarray) -> pa.RecordBatch:
    return batch(lang=pa.array([lang] * len(phrases), pa.string()), phrase=pa.array(phrases, pa.string()),
                 words=np.full(len(phrases), words, np.int32), n=n)


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``LONGEST`` words that occur ``least`` times or more, and the words of each language.

    The first result has (lang, phrase, words, n), the second (lang, total). Words are what spaces
    and tabs leave between them, with A-Z in lower case; no phrase goes across one of .,;:!? or a
    line end. Overlapping occurrences count each. There are as many ranges as shuffle partitions,
    and a task holds the paths of one.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = map_batches(texts, _parts(ranges), "lang string, range int, words binary, shape binary, arcs binary, weights binary")
    owned = parts.repartitionById(ranges, F.col("range")).drop("range")
    found = materialize(map_batches(owned, _united(least), "lang string, phrase string, words int, n long"))
    return found.where("words > 0"), found.where("words = 0").groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = 100) -> DataFrame:
    """Phrases of two and more words that occur together more often than their parts suggest.

    ``docs`` has (text, lang); a null language counts as "und" and a null text as empty. Returns
    lang, phrase, a (its occurrences, ``least`` or more), and of the cut into two parts that
    explains it best l and r (occurrences of the parts), n (all words of the language) and score,
    1000 * a * n / (l * r) rounded down; of equal cuts the earliest counts. A phrase is left out if
    a longer one holds it and occurs as often. Repeated rows count each; an empty table gives an
    empty result.
    """
    known, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    long = known.where("words > 1")
    # What holds a phrase as often as it occurs holds it in one word more as well.
    inner = (long.where("words > 2")
             .select("lang", "n", F.explode(F.array(F.array_join(F.slice(words, F.lit(1), F.col("words") - 1), " "),
                                                    F.array_join(F.slice(words, F.lit(2), F.col("words") - 1), " "))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    alone = (long.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").drop("longer"))
    cuts = (alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right")))
    part = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias("occurs"))
    weighed = (cuts.join(part.withColumnsRenamed({"part": "left", "occurs": "l"}), ["lang", "left"])
               .join(part.withColumnsRenamed({"part": "right", "occurs": "r"}), ["lang", "right"])
               # At most one row for each language.
               .join(F.broadcast(totals), "lang"))
    exact = "cast(1000 * cast(a AS decimal(18, 0)) * cast(total AS decimal(16, 0)) AS decimal(38, 0))"
    score = F.expr(f"{exact} div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))")
    best = (weighed.select("lang", "phrase", F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n")).alias("cut"))
            .groupBy("lang", "phrase").agg(F.min("cut").alias("cut")))
    return best.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def ranked(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` collocations of each language by score, with their rank.

    A language's phrases are first thinned out in many groups, of which each keeps its own best.
    """
    best = (F.desc("score"), F.desc("a"), "phrase")
    groups = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*best)
    return (found.withColumn("rank", F.row_number().over(groups)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
