"""Removal of word passages that an earlier document already holds."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailflow.llm.repeats import Marks, rewrite_repeats
from retailflow.llm.spans import Texts, covered, ngrams


def remove_repeated_passages(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every run of ``window`` or more words that also stands in a document of smaller id.

    Each window of words gets a Rabin-Karp hash; windows held by a smaller id go, and
    overlapping ones merge into maximal intervals. Returns, for every row: ``key``, ``n_words``,
    ``removed`` (the intervals, in words, end exclusive) and ``kept_text``, the other words
    joined by single spaces. Words are what white space (space, tab to carriage return)
    separates. A null or empty text has none; rows without an id lose nothing; rows that
    repeat an id don't count against each other.
    """

    def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = Texts(texts)
        starts, ends, first = found.words()
        hashes, at = ngrams(found.hashes(starts, ends), first, window)
        return hashes, np.searchsorted(at, first)

    def cut(part: pa.RecordBatch, marks: Marks) -> pa.RecordBatch:
        found = Texts(part.column("_text"))
        starts, ends, first = found.words()
        hashes, at = ngrams(found.hashes(starts, ends), first, window)
        gone = covered(at[marks.of(part.column(key), np.searchsorted(at, first), hashes)], window, len(starts))
        edge = np.zeros(len(gone) + 1, bool)
        edge[first] = True
        before, after = np.r_[False, gone], np.r_[gone, False]
        opens, closes = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
        offset = first[np.searchsorted(first, opens, "right") - 1]
        intervals = pa.StructArray.from_arrays([pa.array((x - offset).astype(np.int32)) for x in (opens, closes)], ["start", "end"])
        per_row = np.searchsorted(opens, first).astype(np.int32)
        kept, data = [], found.data.tobytes()
        for i, low in enumerate(first[:-1]):
            words = data[found.bounds[i] : found.bounds[i + 1]].split()
            if per_row[i + 1] > per_row[i]:
                words = compress(words, ~gone[low : first[i + 1]])
            kept.append(b" ".join(words))
        columns = [part.column(key), pa.array(np.diff(first)), pa.ListArray.from_arrays(per_row, intervals), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, [key, "n_words", "removed", "kept_text"])

    schema = f"`{key}` long, n_words long, removed array<struct<start int, end int>>, kept_text string"
    return rewrite_repeats(docs, windows, cut, schema, key, text)
