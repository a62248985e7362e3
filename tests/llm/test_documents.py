"""Jobs over whole tables, against plain Python versions of what they promise."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from retailflow.llm import jobs

from folders import data_root


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def texts(spark, source):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()}


def rows(frame):
    found = frame.collect()
    out = {r[0]: r for r in found}
    assert len(out) == len(found)
    return out


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_encoding_equals_the_library(spark, source, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model())
    found = rows(jobs.encoded_documents(spark, source))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        ids = library.encode(text or "")
        assert tuple(found[key]) == (key, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def test_test_items_are_found(spark, source, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{source}/benchmark.parquet").collect():
        w = split(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(r.item_id))
    sizes = {len(w) for w in windows}
    found = rows(jobs.contaminated_documents(spark, source))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        w, hit, items = split(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(w[i : i + n])]
        assert tuple(found[key]) == (key, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    assert any(r.contaminated for r in found.values())


def test_repeated_passages_are_removed(spark, source, texts):
    first = {}
    for key in sorted(texts):
        w = words_of(texts[key])
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), key)
    found = rows(jobs.documents_without_repeated_passages(spark, source))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        w = words_of(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < key for j in range(i, i + 13)}
        assert tuple(found[key]) == (key, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone)))


def test_repeated_lines_are_removed(spark, source, texts):
    key_of = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\r\x0b\x0c"))
    first = {}
    for key in sorted(texts):
        for line in (texts[key] or "").split("\n"):
            first.setdefault(key_of(line), key)
    found = rows(jobs.documents_without_repeated_lines(spark, source))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < 10 or first[key_of(x)] == key]
        assert tuple(found[key]) == (key, len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_quality_measures(spark, source, texts):
    found = rows(jobs.judged_documents(spark, source))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        w, text = words_of(text), text or ""
        windows = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if windows[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if words_of(x)]
        r = found[key]
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, key
        assert not (failed and r.kept)
    assert sum(r.kept for r in found.values()) > 0.8 * len(found)


def test_known_secrets(spark, source, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = rows(jobs.documents_with_secrets(spark, source))
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        text = text or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = Counter(x[2] for x in spans)
        r = found[key]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert tuple(r)[1:5] == (kinds["assign"], kinds["access"], kinds["hex"], sha(base)), key
        assert set(filter(None, base.split(","))) <= set(r.spans.split(","))
    assert sum(r.n_assign + r.n_access + r.n_hex for r in found.values())


def test_shards_are_even_and_gapless(spark, source, texts):
    found = rows(jobs.sharded_documents(spark, source))
    assert found.keys() == texts.keys()
    slots, sizes = defaultdict(list), Counter()
    for key, text in texts.items():
        r, data = found[key], (text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) == set(range(24))
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    largest = max(r.size for r in found.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest


def test_page_texts(spark, source):
    from html import unescape

    pages = spark.read.parquet(f"{source}/pages.parquet").collect()
    found = rows(jobs.page_texts(spark, source))
    for page in pages:
        article = (page.html or "").partition("<article>")[2].partition("</article>")[0]
        blocks = re.split(r"</?(?:p|h1)>", article)
        want = "\n".join(x for b in blocks if (x := " ".join(unescape(re.sub(r"<[^>]*>", " " if "br" in b else "", b)).split())))
        assert (found[page.page_id].text, found[page.page_id].n_chars) == (want, len(want))
