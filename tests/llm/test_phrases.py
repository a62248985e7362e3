"""Phrases against a plain count of all runs of words."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from folders import data_root
from retailflow.llm.phrases import DoubleArrayTrie, find_phrases


def plain(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    report = set()
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in often.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        report |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)}
    return report


@pytest.mark.parametrize("folder, least, top", [("sf0.01", 30, 2000), ("odd", 5, 100)])
def test_phrases_of_whole_tables(spark, folder, least, top):
    docs = spark.read.parquet(f"{data_root()}/{folder}/documents.parquet")
    found = [tuple(r) for r in find_phrases(docs, least=least, top=top).collect()]
    assert len(found) == len(set(found)) and set(found) == plain([tuple(r) for r in docs.select("lang", "text").collect()], least, top)


def test_small_and_odd_texts(spark):
    rows = [("en", "en EN, en\ten  en"), ("de", "de de de"), (None, "a b\na b"), ("und", "a b"), ("fr", None), ("fr", ""), ("x", " . ")]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int")
    found = {tuple(r) for r in find_phrases(docs, least=2).collect()}
    assert found == plain(rows, 2, 2000) and ("und", 1, "a b", 3, 3, 3, 6, 1000000) in found
    assert find_phrases(docs.limit(0)).count() == 0


def test_trie_holds_its_sequences_only():
    rng = np.random.default_rng(1)
    sequences = {tuple(rng.integers(1, 30, rng.integers(1, 5)).tolist()) for _ in range(500)}
    trie = DoubleArrayTrie(sorted(sequences))
    known = {s[:i] for s in sequences for i in range(1, len(s) + 1)}
    for _ in range(3000):
        state, sequence = np.zeros(1, np.int64), tuple(rng.integers(0, 31, rng.integers(1, 5)).tolist())
        for symbol in sequence:
            state = trie.step(state, np.array([min(symbol, 29)])) if state[0] >= 0 else state
        sequence = tuple(min(s, 29) for s in sequence)
        assert (state[0] >= 0) == (sequence in known) and (state[0] < 0 or trie.states[sequence] == state[0])
