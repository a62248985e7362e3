"""Web archives: WARC records in Zstandard frames, with the dictionary in the archive's first frame.

Both functions are plain Spark reads and writes, so archives can lie on any storage that Spark reaches, and a lost
executor's archives are written again or not at all.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.joins import spread_join

_DICTIONARY = (0x184D2A5D).to_bytes(4, "little")
_ZSTD, _ZSTD_DICTIONARY = (0xFD2FB528).to_bytes(4, "little"), (0xEC30A437).to_bytes(4, "little")
#: An empty skippable frame. Spark's text writer puts it behind each record; decoders pass over it.
_NOTHING = (0x184D2A50).to_bytes(4, "little") + bytes(4)
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"
_STEP = 1 << 14


def _header_lines(fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {re.sub(r'[\s\x00-\x1f]+', ' ', str(value)).strip()}\r\n" for name, value in fields.items() if value is not None)
    return "".join(lines).encode() + b"\r\n"


def warc_record(record_id: object, uri: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One WARC record of a page: a response, or a revisit without payload if ``refers_to`` names an equal response."""
    http = b"HTTP/1.1 200 OK\r\n" + _header_lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    name = lambda key: f"<{_ID}{'' if key is None else key}>"
    return b"WARC/1.1\r\n" + _header_lines({
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }) + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on ``samples``; if there are too few to train on, their text itself."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-size:] or bytes(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(
    pages: DataFrame, folder: str, page: str = "page_id", url: str = "url", html: str = "html",
    least: int = 1000, samples: int = 300, dictionary_bytes: int = 32768,
) -> None:
    """Write a record for each page to new archives in ``folder``, one archive for each part of the table.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id is a response and the
    others are revisits that refer to it; smaller ones are all responses. Rows that repeat that largest id are
    responses too, as are equal pages without any id. Null html is an empty payload, and a null url is left out of
    the record. Each archive's dictionary is trained on its first ``samples`` records.
    """
    rows = pages.select(F.col(page).alias("id"), F.col(url).alias("url"), F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    keyed = rows.withColumn("digest", F.when(F.length("payload") >= least, F.sha1("payload")))
    known = keyed.where("digest is not null").groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = spread_join(keyed, known, ["digest"], "id").withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(*row) for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        first = [r for _, r in zip(range(samples), records)]
        if not first:
            return
        dictionary = _dictionary(first, dictionary_bytes)
        packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        content = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        frames, size = [_DICTIONARY + len(content).to_bytes(4, "little") + content], 0
        for group in (first, records):
            for record in group:
                frames.append(packer.compress(record))
                size += len(frames[-1])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames, size = [], 0
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = linked.select("id", "url", "payload", "refers_to", now).mapInArrow(archive, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _NOTHING.decode()).text(folder)


def read_frames(content: bytes) -> Iterator[bytes]:
    """The records of an archive, each decoded from a frame of its own."""
    data, at = memoryview(content), 0
    unpacker = zstandard.ZstdDecompressor()
    while at < len(data):
        magic = bytes(data[at : at + 4])
        if magic[1:] == _DICTIONARY[1:] and magic[0] >> 4 == 5:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise ValueError(f"the frame at byte {at} is cut off")
            if magic == _DICTIONARY and at == 0:
                packed = bytes(data[8 : 8 + size])
                plain = zstandard.ZstdDecompressor().decompressobj().decompress(packed) if packed[:4] == _ZSTD else packed
                kind = zstandard.DICT_TYPE_FULLDICT if plain[:4] == _ZSTD_DICTIONARY else zstandard.DICT_TYPE_RAWCONTENT
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(plain, dict_type=kind))
            at += 8 + size
            continue
        frame, found, start = unpacker.decompressobj(), [], at
        while not frame.eof:
            if at >= len(data):
                raise ValueError(f"the frame at byte {start} is cut off")
            found.append(frame.decompress(data[at : at + _STEP]))
            at += _STEP
        at = min(at, len(data)) - len(frame.unused_data)
        yield b"".join(found)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _sha1(digest: str) -> str | None:
    """The hex form of a payload digest, which archives write in base 32 or hex."""
    value = digest.removeprefix("sha1:")
    if value == digest:
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse_record(record: bytes) -> dict[str, object]:
    """Fields of one record; raises ValueError if its headers or lengths are wrong or its payload isn't what its digest says."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    fields = _fields(lines)
    length = fields.get("content-length", "")
    if not gap or not version.startswith(b"WARC/1.") or not {"warc-type", "warc-record-id", "warc-date"} <= fields.keys() or not length.isdecimal():
        raise ValueError("no valid WARC header")
    if len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"the record has {len(rest) - 4} bytes instead of {length}")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    said = _fields(http.partition(b"\r\n")[2]).get("content-length", "")
    kind, digest = fields["warc-type"], _sha1(fields.get("warc-payload-digest", ""))
    out = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "url": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": digest, "payload": None,
           "payload_bytes": int(said) if said.isdecimal() else None}
    if kind == "response":
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found) or (said.isdecimal() and int(said) != len(payload)):
            raise ValueError("the payload differs from its digest or length")
        out |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": found}
    return out


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, or per damaged one.

    Columns: ``archive``, ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_digest`` (SHA-1, hex), ``payload`` (null for
    all but responses), ``payload_bytes`` (for revisits the length of the payload they refer to) and ``error``. A record
    with wrong headers, lengths or digest gives a row with ``error`` and no other fields; a broken frame gives one
    such row and ends its archive, since the next frame can't be found. An archive is held whole by its task, so
    use archives of a few hundred megabytes at most.
    """
    names = ("record_id", "record_type", "url", "refers_to", "payload_digest", "payload", "payload_bytes", "error")
    kinds = [pa.string()] * 5 + [pa.binary(), pa.int64(), pa.string()]

    def records(content: bytes) -> Iterator[dict]:
        try:
            for record in read_frames(content):
                try:
                    yield parse_record(record)
                except ValueError as wrong:
                    yield {"error": str(wrong)}
        except (ValueError, zstandard.ZstdError) as broken:
            yield {"error": str(broken)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(found: list[dict], path: str) -> pa.RecordBatch:
            columns = [pa.array([path] * len(found)), *[pa.array([r.get(n) for r in found], k) for n, k in zip(names, kinds)]]
            return pa.RecordBatch.from_arrays(columns, ["archive", *names])

        for batch in batches:
            for row, path in enumerate(batch.column("path").to_pylist()):
                found, size = [], 0
                for record in records(batch.column("content")[row].as_py()):
                    found.append(record)
                    size += len(record.get("payload") or b"") + 200
                    if size > 1 << 22:
                        yield packed(found, path)
                        found, size = [], 0
                if found:
                    yield packed(found, path)

    types = "archive string, record_id string, record_type string, url string, refers_to string, payload_digest string, payload binary, payload_bytes long, error string"
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, types)


def page_of(record: str) -> Column:
    """The page id within a record id that ``write_archives`` gave, as text."""
    return F.nullif(F.substring_index(record, _ID, -1), F.lit(""))
