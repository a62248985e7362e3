"""Rules that reject documents of low quality, with lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.joins import spread_join
from retailflow.llm.spans import Texts, covered, mix, ngrams, repeated, slices
from retailflow.session import checkpoint_root

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


def _measured(part: pa.RecordBatch) -> pa.RecordBatch:
    raw, folded = Texts(part.column("text")), Texts(part.column("text"), fold=True)
    starts, ends, first = raw.words()
    words = np.r_[0, np.cumsum(raw.characters(starts, ends))]
    windows, at = ngrams(raw.hashes(starts, ends), first, 8)
    _, again = repeated(np.searchsorted(at, first), windows)
    twice = np.r_[0, np.cumsum(covered(at[again], 8, len(starts)))]
    keys, _, n_words, first_line = folded.line_keys()
    line_starts, line_ends, _ = raw.lines()
    some = np.flatnonzero(n_words)
    of_line = np.searchsorted(some, first_line)
    copy, _ = repeated(of_line, raw.hashes(line_starts, line_ends)[some])
    copies = np.r_[0, np.cumsum(copy)]
    later, _ = repeated(of_line, keys[some])
    content = np.zeros(len(some) + 1, np.uint64)
    np.cumsum(np.where(later, np.uint64(0), mix(keys[some])), out=content[1:])
    lines = pa.StructArray.from_arrays(
        [pa.array(keys[some].view(np.int64)), pa.array(n_words[some].astype(np.int32)), pa.array(~later)], ["line", "words", "new"]
    )
    columns = {
        "id": part.column("id"),
        "host": part.column("host"),
        "n_words": pa.array(np.diff(first)),
        "word_chars": pa.array(np.diff(words[first])),
        "n_symbols": pa.array(raw.count(_SYMBOLS)),
        "n_dup_lines": pa.array(np.diff(copies[of_line])),
        "n_repeat_words": pa.array(np.diff(twice[first])),
        "content": pa.array(np.diff(content[of_line]).view(np.int64)),
        "lines": pa.ListArray.from_arrays(of_line.astype(np.int32), lines),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def judge_documents(
    docs: DataFrame, max_documents: int = 50, min_left: float = 0.2, min_words: int = 20, max_repeated: float = 0.3, key: str = "doc_id", text: str = "text", host: str = "source"
) -> DataFrame:
    """Measure each document and say whether it is worth keeping.

    A document fails at once with fewer than ``min_words`` words, or with more than ``max_repeated``
    of them in runs of 8 words that it holds twice. Else its lines are looked up among all lines of
    its host: a line in more than ``max_documents`` different documents is boilerplate, and a document
    that keeps less than ``min_left`` of its words without boilerplate is rejected. Copies are not
    boilerplate: documents with the same set of lines count once. Lines are compared trimmed and in lower case. Returns, for every
    row: ``key``, the measures, ``n_left`` (words outside boilerplate), ``base_failed`` and ``kept``.
    A null text has no words; a null host is a host of its own; repeated rows are judged each.
    """
    checkpoint_root(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_measured, slices(batch, "text"))

    measures = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    measured = (
        docs.select(F.col(key).alias("id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).alias("text"))
        .mapInArrow(measure, f"id {dict(docs.dtypes)[key]}, host string, {measures}, content long, lines array<struct<line:long,words:int,new:boolean>>")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    lines = measured.select("row", "host", "content", F.inline("lines"))
    different = lines.where("new").select("host", "line", "content").distinct()
    boilerplate = different.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("host", "line")
    lost = spread_join(lines, boilerplate, ["host", "line"], "row", "inner").groupBy("row").agg(F.sum("words").alias("lost"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (
        measured.drop("content", "lines", "host")
        .join(lost, "row", "left")
        .withColumns({"n_left": left, "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_left") >= min_left * F.col("n_words")))
        .drop("row", "lost")
        .withColumnRenamed("id", key)
    )
