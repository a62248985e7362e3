"""Removal of lines that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.llm.repeats import Marks, rewrite_repeats
from retailflow.llm.spans import Texts


def remove_repeated_lines(docs: DataFrame, min_characters: int = 10, key: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Drop each line that also stands in a document of smaller id, and put the rest back together in order.

    Lines are compared without white space at both ends and with A-Z in lower case; lines
    with fewer than ``min_characters`` such characters always stay, so that blank lines and
    list marks do not count as copies. The document of smallest id keeps all its lines, also
    those it repeats itself. Returns, for every row: ``key``, ``n_lines``, ``n_dropped``, ``kept_text``
    and, if any are named, the columns ``keep`` within the column ``others``. A null or empty text is one empty line; rows without an id lose nothing.
    """

    def keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, characters, _, first = Texts(texts, fold=True).line_keys()
        at = np.flatnonzero(characters >= min_characters)
        return hashes[at], np.searchsorted(at, first)

    def rebuild(part: pa.RecordBatch, marks: Marks) -> pa.RecordBatch:
        column = part.column("_text")
        hashes, characters, _, first = Texts(column, fold=True).line_keys()
        gone = marks.of(part.column(key), first, hashes) & (characters >= min_characters)
        dropped = np.diff(np.r_[0, np.cumsum(gone)][first])
        texts = [x or "" for x in column.to_pylist()]
        for i in np.flatnonzero(dropped):
            texts[i] = "\n".join(compress(texts[i].split("\n"), ~gone[first[i] : first[i + 1]]))
        columns = [part.column(key), pa.array(np.diff(first)), pa.array(dropped), pa.array(texts, pa.string()), *map(part.column, others)]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    others = ["others"] if keep else []
    rows = docs.select(F.col(key), F.col(text), *[F.struct(*[F.col(f"`{name}`") for name in keep]).alias(x) for x in others])
    schema = T.StructType().add(key, "long").add("n_lines", "long").add("n_dropped", "long").add("kept_text", "string")
    for name in others:
        schema.add(name, rows.schema[name].dataType)
    return rewrite_repeats(rows, keys, rebuild, schema, key, text, others)
