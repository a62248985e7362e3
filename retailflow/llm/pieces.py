"""Encoding to and decoding from the pieces of a merge-type SentencePiece vocabulary."""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.spans import slices

SPACE = "▁"
NEVER = float("inf")


class Pairs:
    """Merges many short runs at once; each has a column with an agenda of its adjacent pairs."""

    def __init__(self, ids: dict[str, int], ranks: dict[str, float]) -> None:
        self.none = max(ids.values()) + 1
        self.characters = np.full(0x110000, self.none, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        parts = [
            (ids[piece[:cut]] * (self.none + 1) + ids[piece[cut:]], rank, ids[piece])
            for piece, rank in ranks.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        ]
        keys, ranked, made = (np.array(x) for x in zip(*sorted(parts), (2**62, NEVER, self.none)))
        self.keys, self.made = keys, made.astype(np.int32)
        self.order = np.unique(ranked, return_inverse=True)[1].astype(np.int32) << 7
        self.never = self.order[-1]

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the order of scores, and the piece that each pair forms."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        at = np.searchsorted(self.keys, keys)
        at[self.keys[at] != keys] = len(self.keys) - 1
        return self.order[at], self.made[at]

    def merge(self, characters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, longest: int) -> Iterator[list[int]]:
        """Ids of the runs at ``starts``, none of more than ``longest`` (at most 64) characters."""
        rows = np.arange(longest + 1, dtype=np.int32)[:, None]
        symbols = np.where(rows < sizes, characters[np.minimum(starts + rows, len(characters) - 1)], self.none)
        after, before = (np.repeat(x, len(starts), axis=1) for x in (rows + 1, (rows - 1) % (longest + 1)))
        agenda, made = np.full(symbols.shape, self.never), np.full(symbols.shape, self.none, np.int32)
        agenda[:-1], made[:-1] = self._find(symbols[:-1], symbols[1:])
        agenda += rows
        while len(run := np.flatnonzero((best := agenda.min(axis=0, initial=self.never)) < self.never)):
            i = best[run] & 127
            j = after[i, run]
            k = after[j, run]
            symbols[i, run], symbols[j, run], agenda[j, run] = made[i, run], self.none, self.never
            after[i, run], before[k, run] = k, i
            for a, b in ((i, k), (before[i, run], i)):  # the last row is empty and stands for both ends
                order, piece = self._find(symbols[a, run], symbols[b, run])
                agenda[a, run], made[a, run] = order + a, piece
        left = symbols.T != self.none
        ids, ends = symbols.T[left].tolist(), np.cumsum(left.sum(axis=1)).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))


class Pieces:
    """Encodes by merging adjacent symbols in order of their score, and checks itself against the library.

    A text is cut into runs where no piece of the vocabulary can cross: before a space mark that
    follows another character, and around line breaks. Runs merge on their own and repeat, so what
    they give is kept, for up to ``limit`` runs; beyond that, only those of the present batch stay.
    A vocabulary without such cuts takes texts whole.
    """

    def __init__(self, model_file: str, limit: int = 300_000) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.limit = limit
        names = {i: library.id_to_piece(i) for i in range(library.get_piece_size())}
        self.bytes = {int(p[3:5], 16): i for i, p in names.items() if library.is_byte(i)}
        special = lambda i: library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)
        self.ids = {piece: i for i, piece in names.items() if not special(i)}
        self.ranks = {piece: -library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.pairs = Pairs(self.ids, self.ranks)
        self.apart = not any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ranks)
        self.runs = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if self.apart else r"(?s).+").findall
        probe = "  Aﬁ é  b "
        self.plain = library.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        self.decimal = [str(i) for i in names]
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, run: str) -> list[int]:
        """Take the adjacent pair of best score, leftmost first, until no pair forms a piece."""
        symbols = self._merged_symbols(run)
        try:
            return [self.ids[x] for x in symbols]
        except KeyError:
            rest = lambda x: [self.bytes[b] for b in x.encode()] if self.bytes else [self.library.unk_id()]
            return [i for x in symbols for i in ([self.ids[x]] if x in self.ids else rest(x))]

    def _merged_symbols(self, run: str) -> list[str]:
        """The agenda is a heap; entries whose symbols have merged with others meanwhile are passed over."""
        ranks, symbols, n = self.ranks, list(run), len(run)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(ranks[pair], i, pair) for i in range(n - 1) if (pair := run[i : i + 2]) in ranks]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j >= n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in ranks:
                    heappush(agenda, (ranks[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in ranks:
                heappush(agenda, (ranks[new], h, new))
        return [x for x in symbols if x]

    def merged_together(self, runs: list[str]) -> list[list[int]]:
        """``merged`` for many runs: those of similar length, with known characters only, take their merges side by side."""
        sizes = np.fromiter(map(len, runs), np.int64, len(runs))
        characters = self.pairs.characters[np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(sizes) - sizes
        strange = np.logical_or.reduceat(characters == self.pairs.none, starts)
        found: list[list[int]] = [[]] * len(runs)
        shortest = 0
        for longest in (8, 16, 32, 64):
            which = np.flatnonzero((sizes > shortest) & (sizes <= longest) & ~strange)
            for i, ids in zip(which.tolist(), self.pairs.merge(characters, starts[which], sizes[which], longest)):
                found[i] = ids
            shortest = longest
        for i in np.flatnonzero((sizes > shortest) | strange).tolist():
            found[i] = self.merged(runs[i])
        return found

    def learn(self, runs: list[str]) -> None:
        """Encode runs not seen yet, and compare all of them with the library, in short texts of a run a line."""
        found = self.merged_together(runs)
        self.known.update(zip(runs, map(tuple, found)))
        if self.apart and self.plain:
            line, lines = self.merged("\n"), range(0, len(runs), 64)
            ours = [self.merged(SPACE) + [i for ids in found[k : k + 64] for i in line + ids] for k in lines]
            theirs = self.library.encode(["\n" + "\n".join(runs[k : k + 64]).replace(SPACE, " ") for k in lines], num_threads=1)
        else:
            ours, theirs = found, [self.library.encode(run) for run in runs]
        if ours != theirs:
            raise ValueError("the vocabulary does not encode by merges of adjacent symbols alone")

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[str]]:
        """For each text all ids, and the same as decimal numbers joined by commas."""
        if self.plain:
            runs = [self.runs(SPACE + x.replace(" ", SPACE)) if x else [] for x in texts]
        else:
            runs = [self.runs(self.library.normalize(x)) for x in texts]
        different = set().union(*runs)
        if len(self.known) > self.limit:
            self.known = {run: self.known[run] for run in different if run in self.known}
        if new := different.difference(self.known):
            self.learn(list(new))
            gc.freeze()  # else every collection walks through all known runs
        found = [list(chain.from_iterable([self.known[run] for run in x])) for x in runs]
        return found, [",".join([self.decimal[i] for i in ids]) for ids in found]


@cache
def _pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text into vocabulary ids and decode them again.

    Ids come from an agenda of adjacent symbol pairs in order of their merge score. In each Arrow
    batch, every word not met before is compared with what the sentencepiece library gives; a
    difference raises an error. No begin or end ids are added. ``model_file`` must be readable at
    that path on every executor. Returns, for every row: ``key``, ``n_tokens``, ``ids`` (decimal,
    joined by commas) and ``decoded``. A null or empty text has no ids and decodes to an empty text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids, decimal = pieces.encode(texts)
                decoded = pieces.library.decode(ids, num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array([len(x) for x in ids], pa.int64()), pa.array(decimal, pa.string()), pa.array(decoded, pa.string())],
                    [key, "n_tokens", "ids", "decoded"],
                )
        pieces.known.clear()  # the process stays for tasks of other jobs

    texts = docs.select(F.col(key).cast("long").alias(key), F.col(text).alias("text"))
    return texts.mapInArrow(encode, f"`{key}` long, n_tokens long, ids string, decoded string")
