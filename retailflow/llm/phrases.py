"""Phrases whose words stand together more often than their parts would suggest, for each language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.spans import Texts, mix, ngrams, slices
from retailflow.session import checkpoint_root

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATORS = _BREAKS | np.isin(np.arange(256), [0x20, 0x09])
_LONGEST = 4
#: Bits of the filter for frequent phrases. A larger corpus fills it and lets more through, but never less.
_FILTER_BITS = 1 << 25
_SEEN = 1 << 20
_SLICE = 1 << 20


class _Words:
    """Words of one slice of texts; ``pieces`` are the indexes of each piece's first word, then the number of words."""

    def __init__(self, part: pa.RecordBatch):
        self.texts = Texts(part.column("text"), fold=True)
        self.starts, self.ends, self.first = self.texts.words(_SEPARATORS)
        self.hashes = self.texts.hashes(self.starts, self.ends)
        before = np.r_[0, np.cumsum(_BREAKS[self.texts.data])]
        opens = np.ones(len(self.starts), bool)
        opens[1:] = before[self.starts[1:]] != before[self.ends[:-1]]
        opens[self.first[:-1][np.diff(self.first) > 0]] = True
        self.pieces = np.r_[np.flatnonzero(opens), len(self.starts)]

    def of_texts(self, values: np.ndarray) -> np.ndarray:
        """A value of each text, for each of its words."""
        return np.repeat(values, np.diff(self.first))

    def phrase(self, at: int, size: int) -> bytes:
        return b" ".join(self.texts.data[s:e].tobytes() for s, e in zip(self.starts[at : at + size], self.ends[at : at + size]))


def _language_hashes(part: pa.RecordBatch) -> np.ndarray:
    languages = Texts(part.column("lang"))
    return languages.hashes(languages.bounds[:-1], languages.bounds[1:])


def _keys(words: _Words, part: pa.RecordBatch, most: int) -> list[np.ndarray]:
    """For each length up to ``most``, a key of the phrase from each word that fits in its piece, else 0. Languages don't share keys."""
    singles = mix(words.hashes + mix(words.of_texts(_language_hashes(part))))
    found = [singles]
    for size in range(2, most + 1):
        hashes, at = ngrams(singles, words.pieces, size)
        found.append(np.zeros(len(singles), np.uint64))
        found[-1][at] = hashes | np.uint64(1)
    return found


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, each with its texts in order of ``home``."""
    for part in slices(batch, "text", _SLICE):
        yield part.take(pc.sort_indices(part.column("home")))


def _counted(keys: np.ndarray, homes: np.ndarray) -> pa.RecordBatch:
    """Each key with its occurrences and the least home among them; homes must rise."""
    values, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts), pa.array(homes[first])], ["key", "n", "home"])


def _may_hold(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the filter may have been built from a value: never wrong about one that it was built from."""
    bit = values & np.uint64(_FILTER_BITS - 1)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def _filter_of(values: DataFrame) -> np.ndarray:
    """Bits set for all of column ``value``; at most ``_FILTER_BITS`` / 64 numbers pass through the driver."""
    bit = F.col("value").bitwiseAND(_FILTER_BITS - 1)
    packed = values.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(value & 63 as int))")).alias("bits")).toArrow()
    known = np.zeros(_FILTER_BITS // 64, np.uint64)
    known[packed.column("at").to_numpy()] = packed.column("bits").to_numpy().view(np.uint64)
    return known


class DoubleArrayTrie:
    """Sequences of symbols (from 1) in two arrays: from state s, symbol c leads to base[s] + c if check there is s."""

    def __init__(self, sequences: Sequence[tuple[int, ...]]):
        below: dict[tuple[int, ...], set[int]] = {(): set()}
        for sequence in sequences:
            for i, symbol in enumerate(sequence):
                below.setdefault(sequence[:i], set()).add(symbol)
                below.setdefault(sequence[: i + 1], set())
        symbols = max((max(s) for s in below.values() if s), default=0)
        self.base = np.zeros(2 * (symbols + len(below)) + 2, np.int64)
        self.check = np.full(len(self.base), -1, np.int64)
        self.states = {(): 0}
        self.check[0], free = -2, symbols + 1
        for node in sorted(below, key=lambda n: (len(n), n)):
            children = np.array(sorted(below[node]), np.int64)
            if not len(children):
                continue
            while self.check[free] != -1:
                free += 1
            base = free - int(children[0])
            while True:
                if base + int(children[-1]) >= len(self.check):
                    self.base = np.r_[self.base, np.zeros_like(self.base)]
                    self.check = np.r_[self.check, np.full(len(self.check), -1, np.int64)]
                if (self.check[base + children] == -1).all():
                    break
                base += 1
            state = self.states[node]
            self.base[state] = base
            self.check[base + children] = state
            self.states |= {(*node, c): base + c for c in children.tolist()}
        self.size = int(np.flatnonzero(self.check != -1)[-1]) + 1
        # Room for any symbol behind the last state, so that steps need no bounds check.
        self.base = np.r_[self.base[: self.size], np.zeros(symbols + 1, np.int64)]
        self.check = np.r_[self.check[: self.size], np.full(int(self.base.max()) + symbols + 1, -1, np.int64)]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next state for each state and symbol, or -1; symbol 0 is no word of the trie."""
        to = self.base[states] + symbols
        return np.where((self.check[to] == states) & (symbols > 0), to, -1)


def _count_states(docs: DataFrame, trie: DoubleArrayTrie, languages: list[str], words: list[str]) -> dict[int, int]:
    """How often each state of the trie is reached from all words of all texts."""

    def hashed(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = Texts(pa.array(values))
        hashes = known.hashes(known.bounds[:-1], known.bounds[1:])
        order = np.argsort(hashes)
        return hashes[order], order + 1

    def symbols(hashes: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        at = np.minimum(np.searchsorted(known[0], hashes), len(known[0]) - 1)
        return np.where(known[0][at] == hashes, known[1][at], 0)

    known_words, known_languages = hashed(words), hashed(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(trie.size, np.int64)
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                found = _Words(part)
                of_word = symbols(found.hashes, known_words)
                of_language = symbols(_language_hashes(part), known_languages)
                end = np.repeat(found.pieces[1:], np.diff(found.pieces))
                at = np.arange(len(of_word))
                state = trie.step(np.zeros(len(of_word), np.int64), found.of_texts(of_language))
                for level in range(_LONGEST + 1):
                    alive = state >= 0
                    at, state = at[alive], state[alive]
                    counts += np.bincount(state, minlength=trie.size)
                    inside = at + level < end[at]
                    at, state = at[inside], state[inside]
                    state = trie.step(state, of_word[at + level])
        hit = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(counts[hit])], ["state", "n"])

    sums = docs.mapInArrow(count, "state long, n long").groupBy("state").agg(F.sum("n").alias("n"))
    return {r.state: r.n for r in sums.collect()}


def find_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how firmly their words stand together.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line breaks, pieces into words at spaces and
    tabs. A phrase counts with at least ``least`` occurrences (``a``). Cut in two, its parts occur ``l`` and ``r`` times;
    the cut with the lowest 2,000,000 a / (l + r), rounded down, gives its score. A phrase is left out if a longer one
    around it occurs at least ``inside`` percent as often. Null texts are empty; a null language is ``und``.

    Counting goes level by level: words and pairs first, then longer phrases where every pair is frequent. This
    works on 64-bit hashes, summed by Spark, and finds the phrases that can reach the report with all their
    rivals; the words of a phrase are then taken from one text that has it, the one with the least hash. Those, at most ``top`` for each language, go with their parts into a double-array trie in every
    task, which counts them in all texts for the figures returned. So what is broadcast depends on the report's
    length, not on the corpus.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    rows = rows.withColumn("home", F.shiftrightunsigned(F.xxhash64("text"), 32))

    def singles_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                words = _Words(part)
                singles, pairs = _keys(words, part, 2)
                homes = words.of_texts(part.column("home").to_numpy())
                yield _counted(singles, homes)
                yield _counted(pairs[pairs > 0], homes[pairs > 0])

    def frequent(counts: DataFrame) -> DataFrame:
        sums = counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("home").alias("home"))
        return sums.where(F.col("n") >= least).checkpoint()

    short = frequent(rows.mapInArrow(singles_and_pairs, "key long, n long, home long"))
    known_pairs = _filter_of(short.select(F.col("key").alias("value")))

    def longer_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                words = _Words(part)
                _, pairs, *longer = _keys(words, part, 4)
                homes = words.of_texts(part.column("home").to_numpy())
                often = _may_hold(known_pairs, pairs)
                for keys in longer:
                    often[:-1] &= often[1:]
                    fit = often & (keys > 0)
                    yield _counted(keys[fit], homes[fit])

    found = short.union(frequent(rows.mapInArrow(longer_ones, "key long, n long, home long")))
    counts = found.select("key", "n")
    known = _filter_of(found.select(F.col("key").alias("value")))
    known_homes = _filter_of(found.select(F.col("key").bitwiseXOR(F.col("home")).alias("value")))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(_SEEN, np.uint64)
        for batch in batches:
            for part in _parts(batch):
                words = _Words(part)
                keys = _keys(words, part, 4)
                homes = words.of_texts(part.column("home").to_numpy()).view(np.uint64)
                owner = words.of_texts(np.arange(part.num_rows))
                for size in range(2, _LONGEST + 1):
                    own = keys[size - 1]
                    fit = np.flatnonzero((own > 0) & _may_hold(known, own))
                    fit = fit[_may_hold(known_homes, own[fit] ^ homes[fit])]
                    own, at = np.unique(own[fit], return_index=True)
                    at = fit[at]
                    place = own & np.uint64(_SEEN - 1)
                    new = seen[place] != own
                    seen[place[new]] = own[new]
                    own, at = own[new], at[new]
                    lefts = np.stack([keys[k - 1][at] for k in range(1, size)], axis=1)
                    rights = np.stack([keys[size - k - 1][at + k] for k in range(1, size)], axis=1)
                    middle = keys[1][at + 1].view(np.int64) if size == 4 else np.zeros(len(at), np.int64)
                    offsets = np.arange(0, (len(at) + 1) * (size - 1), size - 1, dtype=np.int32)
                    lists = [pa.ListArray.from_arrays(offsets, x.reshape(-1).view(np.int64)) for x in (lefts, rights)]
                    phrases = pa.array([words.phrase(i, size) for i in at.tolist()], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.view(np.int64)), pc.take(part.column("lang"), pa.array(owner[at])), phrases, *lists, pa.array(middle)],
                        ["key", "lang", "phrase", "lefts", "rights", "middle"],
                    )

    candidates = (
        rows.mapInArrow(described, "key long, lang string, phrase string, lefts array<long>, rights array<long>, middle long")
        .groupBy("key").agg(F.any_value(F.struct("lang", "phrase", "lefts", "rights", "middle")).alias("x"))
        .join(counts.withColumnRenamed("n", "a"), "key").select("key", "a", "x.*").checkpoint()
    )
    within = F.concat(F.slice("lefts", 2, 2), F.reverse(F.slice(F.reverse("rights"), 2, 2)), F.array("middle"))
    around = candidates.select(F.explode(within).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    kept = candidates.join(around, "key", "left").where(F.coalesce("longer", F.lit(0)) * 100 < F.col("a") * inside)
    cuts = kept.select("key", "a", F.posexplode(F.arrays_zip("lefts", "rights")).alias("k", "parts"))
    cuts = cuts.select("key", "a", "k", F.col("parts.lefts").alias("left"), F.col("parts.rights").alias("right"))
    cuts = cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    scored = kept.join(cuts.groupBy("key").agg(F.min(score).alias("score")), "key")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("lang", "phrase").collect()

    languages = sorted({r.lang for r in best})
    split = [(r.lang, r.phrase.split(" ")) for r in best]
    words = sorted({w for _, phrase in split for w in phrase})
    number = {w: i for i, w in enumerate(words, 1)}
    phrases = [(languages.index(name) + 1, *[number[w] for w in phrase]) for name, phrase in split]
    trie = DoubleArrayTrie([(p[0], *p[i:j]) for p in phrases for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)])
    reached = _count_states(rows, trie, languages, words) if best else {}
    count = lambda symbols: reached[trie.states[symbols]]
    report = []
    for (name, phrase), symbols in zip(split, phrases):
        a, cuts_of = count(symbols), []
        for k in range(1, len(phrase)):
            left, right = count(symbols[: k + 1]), count((symbols[0], *symbols[k + 1 :]))
            cuts_of.append((2000000 * a // (left + right), k, left, right))
        points, _, left, right = min(cuts_of)
        report.append((name, " ".join(phrase), a, left, right, count(symbols[:1]), points))
    report.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = {name: [r[0] for r in report].index(name) for name in languages}
    ranked = [(r[0], i - ranks[r[0]] + 1, *r[1:]) for i, r in enumerate(report)]
    return docs.sparkSession.createDataFrame(ranked, "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
