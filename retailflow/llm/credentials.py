"""Find passwords, keys and other secrets in documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.arrays import bind, running_sums
from retailflow.session import checkpoint_root

#: Known forms of secrets: pattern, the group that holds the secret, and its least number of characters.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}

_SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"

#: Stands for characters of a known form, so that no other string is found there.
_TAKEN = "\x01"

#: Strings that may be random: long runs of the characters that encodings use.
_CANDIDATE = rf"(?<![A-Za-z0-9+/_{_TAKEN}-])[A-Za-z0-9+/_-]{{20,}}+={{0,2}}+(?!{_TAKEN})"

#: Short words before a key that tell its issuer, as in sk_live_.
_PREFIX = "^[A-Za-z]{2,6}[_-](?:[a-z]{2,8}[_-])?(?=[A-Za-z0-9+/_-]{16})"

#: Encodings by their characters, smallest first, and how uneven ordinary text in them is:
#: the sum of squared character shares times the number of characters, less 1.
ENCODINGS = {
    "hex": ("0123456789abcdef", 0.6),
    "upper hex": ("0123456789ABCDEF", 0.6),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 2.0),
    "base64url": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 2.0),
}

#: Share of neighbouring characters of ordinary strings that differ in kind (capital, small letter, digit, sign).
_ORDINARY_CHANGES = 0.2


def _pieces(text: Column, pattern: str, group: int = 0) -> Column:
    """A text cut at all matches: the gap before each, the match and its group; the last gap has no match."""
    return F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part")
    )


def _spans(pieces: Column) -> Column:
    """Start and end of all matches in code points (end exclusive), and the group's text."""
    ends = running_sums(F.transform(pieces, lambda x: F.length(x["gap"]) + F.coalesce(F.length(x["whole"]), F.lit(0))))
    spans = F.zip_with(pieces, ends, lambda x, end: F.struct((end - F.length(x["whole"])).alias("start"), end.alias("end"), x["part"].alias("part")))
    return F.filter(spans, lambda x: x["part"].isNotNull())


def _without(pieces: Column, least: int) -> Column:
    """The text again, with matches of ``least`` or more characters blotted out."""
    return F.array_join(
        F.transform(pieces, lambda x: F.concat(x["gap"], F.when(F.length(x["part"]) >= least, F.repeat(F.lit(_TAKEN), F.length(x["whole"]))).otherwise(F.coalesce(x["whole"], F.lit(""))))), ""
    )


def _span(order: int, kind: str) -> Callable[[Column], Column]:
    return lambda x: F.struct(x["start"].alias("start"), F.lit(order).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"))


def _total(column: Column, value: Callable[[Column], Column]) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda done, x: done + value(x))


def _randomness(part: Column) -> Column:
    """Chance that an ordinary string of this length looks as random; 1 if a test speaks against randomness."""

    def tested(letters: str, uneven: float) -> Column:
        size = len(letters)
        kinds = [sum(f(c) for c in letters) / size for f in (str.isupper, str.islower, str.isdigit)]
        expected_changes = 1 - sum(x * x for x in (*kinds, 1 - sum(kinds)))

        def battery(places: Column) -> Column:
            n = F.size(places)
            counts = F.transform(F.array_distinct(places), lambda c: F.pow(F.size(places) - F.size(F.array_remove(places, c)), F.lit(2.0)))
            uniform = _total(counts, lambda x: x) * size / n - n
            ordinary = (uniform - (size - 1 + n * uneven)) / F.sqrt(2 * (size - 1 + 2 * n * uneven))
            pairs = F.zip_with(F.slice(places, 1, n - 1), F.slice(places, 2, n - 1), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
            up = _total(places, lambda x: F.when(x > 0, 1.0).otherwise(0.0))
            changes = _total(pairs, lambda p: F.when((p["x"] > 0) != (p["y"] > 0), 1.0).otherwise(0.0))
            expected = 2 * up * (n - up) / n
            runs = F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
            serial = F.abs(_total(pairs, lambda p: p["x"] * p["y"])) / F.greatest(_total(places, lambda x: x * x), F.lit(1e-9)) * F.sqrt(n)
            kind_runs = F.length(F.regexp_replace(part, "([A-Z])[A-Z]*|([a-z])[a-z]*|([0-9])[0-9]*|([^A-Za-z0-9])[^A-Za-z0-9]*", "x")) - 1
            spread = (_ORDINARY_CHANGES * (1 - _ORDINARY_CHANGES)) ** 0.5
            mixed = (kind_runs - _ORDINARY_CHANGES * (n - 1)) / (spread * F.sqrt(n - 1.0))
            least_mixed = expected_changes * (n - 1) - 3 * F.sqrt((n - 1) * expected_changes * (1 - expected_changes))
            z = (ordinary - mixed) / 2**0.5
            chance = 1 / (1 + F.exp(-1.5976 * z - 0.07056 * F.pow(z, F.lit(3.0))))
            return F.when((runs < 3) & (serial < 3) & (kind_runs >= least_mixed), chance).otherwise(1.0)

        return bind(F.transform(F.split(part, ""), lambda c: F.instr(F.lit(letters), c).cast("double") - (size + 1) / 2), battery)

    forms = [(F.translate(part, letters, "") == "", tested(letters, uneven)) for letters, uneven in ENCODINGS.values()]
    return reduce(lambda rest, x: F.when(x[0], x[1]).otherwise(rest), reversed(forms), F.lit(1.0))


def find_secrets(docs: DataFrame, false_share: float = 0.01, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Mark secrets of known forms, and other strings that look random.

    Long strings with a digit are tested in the smallest encoding that has all their characters: whether
    the characters are used evenly (chi-squared), change sides and kinds as often as chance would have
    it (runs) and follow each other freely (serial correlation). Short words before a key, as in
    sk_live_, are left aside. The chance that an ordinary string passes is held against all strings of about the same length in the table, so that at most ``false_share`` of
    those reported are ordinary (Benjamini-Hochberg). Returns, for every row: ``key`` and ``spans``
    (start and end in code points, kind: assign, access, hex or random) in order of their start. Random
    strings that touch a known form are not listed again. A null or empty text has no spans.
    """
    checkpoint_root(docs.sparkSession)
    rest, spans = F.coalesce(F.col(text), F.lit("")), []
    found = docs.select(F.col(key), rest.alias("text"), rest.alias("rest"))
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        known = lambda pieces: F.transform(F.filter(_spans(pieces), lambda x: F.length(x["part"]) >= least), _span(order, kind))
        spans.append(F.when(F.col("text").rlike(pattern), bind(_pieces(F.col("text"), pattern, group), known)).otherwise(F.array().cast(_SPANS)))
        found = found.withColumn("rest", F.when(F.col("rest").rlike(pattern), bind(_pieces(F.col("rest"), pattern, group), lambda pieces: _without(pieces, least))).otherwise(F.col("rest")))
    mixed = bind(_pieces(F.col("rest"), _CANDIDATE), lambda pieces: F.filter(_spans(pieces), lambda x: x["part"].rlike("[0-9]") & x["part"].rlike("[A-Za-z]")))

    def judged(x: Column) -> Column:
        own = F.rtrim(F.regexp_replace(x["part"], _PREFIX, ""), F.lit("="))
        return bind(own, lambda part: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), F.floor(F.log2(F.length(part)) * 2).cast("int").alias("band"),
            F.floor(-4 * F.log10(F.greatest(_randomness(part), F.lit(1e-30)))).cast("int").alias("level"),
        ))

    none = F.array().cast("array<struct<start:int,end:int,band:int,level:int>>")
    scanned = found.select(
        key, F.array_sort(F.concat(*spans)).alias("known"), F.when(F.col("rest").rlike(_CANDIDATE), F.transform(mixed, judged)).otherwise(none).alias("strings")
    ).checkpoint()
    levels = scanned.select(F.explode("strings").alias("x")).groupBy("x.band", "x.level").agg(F.count("*").alias("n"))
    above, whole = Window.partitionBy("band").orderBy(F.desc("level")), Window.partitionBy("band")
    passed = levels.withColumns({"reported": F.sum("n").over(above), "all": F.sum("n").over(whole)}).where(F.pow(F.lit(10.0), -F.col("level") / 4) * F.col("all") <= false_share * F.col("reported"))
    limits = passed.groupBy("band").agg(F.min("level").alias("least")).agg(F.map_from_entries(F.collect_list(F.struct("band", "least"))).alias("limits"))
    random = F.transform(
        F.filter("strings", lambda x: F.coalesce(x["level"] >= F.col("limits")[x["band"]], F.lit(False))),
        _span(len(KINDS), "random"),
    )
    return scanned.join(F.broadcast(limits)).select(key, F.array_sort(F.concat("known", random)).alias("spans"))
