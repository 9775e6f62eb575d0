"""Find credentials in texts: fixed formats, and random-looking strings.

Assignments to a password-like name, access key ids and long hexadecimal strings are found by
pattern. Every other long run of key characters is judged by two Markov models of neighbouring
characters, one of random strings and one of ordinary identifiers: the run is reported when it
is much likelier under the first. The models are trained from labelled strings.

Everything runs inside Spark SQL expressions. Spans are counted in characters, end exclusive.
Null and empty texts have no spans; repeated rows each get their row.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# password, passwd, secret, token, api_key or apikey in either case, an assignment, and its value.
# Looking for the first letter alone before the rest of each word makes the search twice as fast.
ASSIGN = (
    r"""[PpSsTtAa](?:(?<=[Pp])[Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|(?<=[Ss])[Ee][Cc][Rr][Ee][Tt]"""
    r"""|(?<=[Tt])[Oo][Kk][Ee][Nn]|(?<=[Aa])[Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Holds every access key id and hexadecimal string.
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
MIN_ASSIGNED = 8
#: Numbers that are summed up in one array at a time.
SUM_BLOCK = 100
KINDS = ("assign", "access", "hex", "random")
#: Log-likelihood ratio (natural) from which a run counts as random.
MIN_RATIO = 12.0
#: Documents whose strings train the models when no labelled strings are given.
TRAINING_DOCUMENTS = 10_000
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running_sums(values: Column) -> Column:
    """For each number of an array, the sum up to and including it.

    Sums are appended within blocks and then shifted by the blocks before, as one long array would be
    copied at every step.
    """
    none = F.expr("cast(array() as array<int>)")
    last = lambda sums: F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))

    def within(part: Column) -> Column:
        return F.aggregate(part, none, lambda sums, value: F.array_append(sums, last(sums) + value))

    def joined(parts: Column) -> Column:
        shifts = within(F.transform(parts, last))
        shifted = lambda shifts: F.transform(
            parts, lambda part, i: F.transform(part, lambda value: value + F.coalesce(F.get(shifts, i - 1), F.lit(0)))
        )
        return F.flatten(_with(shifts, shifted))

    def summed(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(SUM_BLOCK))
        blocks = F.transform(starts, lambda start: within(F.slice(values, start, F.lit(SUM_BLOCK))))
        return F.when(F.size(values) > SUM_BLOCK, _with(blocks, joined)).otherwise(within(values))

    return _with(values, summed)


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Spans of the pattern's leftmost non-overlapping matches, found between the pieces they split ``text`` into."""
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")

    def spans(found: Column, pieces: Column) -> Column:
        sizes = F.zip_with(found, F.slice(pieces, 1, F.size(found)), lambda match, piece: F.length(match) + F.length(piece))
        span = lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("value")
        )
        return F.zip_with(found, _running_sums(sizes), span)

    def split(pieces: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.when(F.size(pieces) > 1, _with(found, lambda found: spans(found, pieces))).otherwise(none)

    return _with(F.split(text, pattern, -1), split)


def _fixed_formats(text: Column, runs: Column) -> Column:
    """Spans in the fixed formats by start, then kind. ``runs`` are the text's runs of key characters."""
    assigned = F.filter(
        _matches(text, ASSIGN, 0), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= MIN_ASSIGNED
    )
    keys = F.concat(_matches(text, ACCESS, 1), _matches(text, HEX, 2))
    return F.array_sort(F.when(F.size(runs) > 0, F.concat(assigned, keys)).otherwise(assigned))


def labelled_strings(documents: DataFrame, limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(value, random): strings in the fixed formats, and the other long words, of ``limit`` documents.

    The documents are those with the smallest hash of their id.
    """
    ids = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.join(ids, "doc_id", "left_semi").select(F.coalesce("text", F.lit("")).alias("_text"))
    assigned = F.regexp_extract("s.value", ASSIGN, 1)
    spans = _with(_matches(F.col("_text"), RUN, 3), lambda runs: _fixed_formats(F.col("_text"), runs))
    secrets = texts.select(F.explode(spans).alias("s")).select(
        F.when(F.col("s.kind") == 0, assigned).otherwise(F.col("s.value")).alias("value"), F.lit(True).alias("random")
    )
    rest = F.regexp_replace(F.regexp_replace(F.regexp_replace("_text", ASSIGN, " "), ACCESS, " "), HEX, " ")
    words = F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0)))
    return secrets.union(texts.select(words.alias("value"), F.lit(False).alias("random")))


def character_ratios(strings: DataFrame) -> list[float]:
    """log P(next character | random) - log P(next character | ordinary) for every pair of characters.

    Element ``128 * a + b`` is that of code ``a`` followed by ``b``. At most one row per pair of
    key characters and label comes to Spark's driver.
    """
    pair = F.explode(F.expr("transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))"))
    counts: dict[tuple[bool, str], int] = {}
    usable = strings.where(F.col("value").rlike("^[A-Za-z0-9+/_=-]{2,}$"))
    for row in usable.select("random", pair.alias("pair")).groupBy("random", "pair").count().collect():
        counts[row["random"], row["pair"]] = row["count"]
    ratios = [0.0] * (128 * 128)
    for a in _ALPHABET:
        total = {kind: sum(counts.get((kind, a + b), 0) for b in _ALPHABET) for kind in (True, False)}
        for b in _ALPHABET:
            likely = [
                math.log((counts.get((kind, a + b), 0) + 0.5) / (total[kind] + 0.5 * len(_ALPHABET))) for kind in (True, False)
            ]
            ratios[128 * ord(a) + ord(b)] = likely[0] - likely[1]
    return ratios


def secret_spans(text: Column, ratios: list[float]) -> Column:
    """The secrets of a text as an array of (start, kind, end, value), by start, then kind.

    ``kind`` indexes KINDS; ``ratios`` are those of ``character_ratios``.
    """
    text = F.coalesce(text, F.lit(""))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def ratio(value: Column) -> Column:
        def total(codes: Column) -> Column:
            pairs = F.sequence(F.lit(0), F.size(codes) - 2)
            pair = lambda i: F.get(table, 128 * F.get(codes, i) + F.get(codes, i + 1))
            return F.aggregate(pairs, F.lit(0.0), lambda total, i: total + pair(i))

        return _with(F.transform(F.split(value, ""), F.ascii), total)

    def random(runs: Column, assigned: Column) -> Column:
        """Random runs that hold no string in a fixed format and meet no assignment."""

        def is_secret(run: Column, before: Column) -> Column:
            previous, following = F.get(assigned, before - 1), F.get(assigned, before)
            apart = (F.coalesce(previous["end"], F.lit(0)) <= run["start"]) & (
                F.coalesce(following["start"], run["end"]) >= run["end"]
            )
            plain = run["value"].rlike("[A-Za-z]") & ~run["value"].rlike(f"{ACCESS}|{HEX}")
            return apart & plain & (ratio(run["value"]) >= MIN_RATIO)

        def judged(both: Column) -> Column:
            # Assignments are in order and apart, so only the last one before a run and the next one can meet it.
            before = _running_sums(F.transform(both, lambda s: (s["kind"] == 0).cast("int")))
            rows = F.zip_with(both, before, lambda s, n: F.struct(s.alias("span"), n.alias("before")))
            secret = lambda row: (row["span"]["kind"] == 3) & is_secret(row["span"], row["before"])
            return F.transform(F.filter(rows, secret), lambda row: row["span"])

        return _with(F.array_sort(F.concat(assigned, runs)), judged)

    def spans(runs: Column) -> Column:
        def both(fixed: Column) -> Column:
            found = _with(F.filter(fixed, lambda s: s["kind"] == 0), lambda assigned: random(runs, assigned))
            return F.when(F.size(runs) > 0, F.array_sort(F.concat(fixed, found))).otherwise(fixed)

        return _with(_fixed_formats(text, runs), both)

    return _with(_matches(text, RUN, 3), spans)


def trained_ratios(documents: DataFrame) -> list[float]:
    """Character ratios learned from the documents' own strings."""
    return character_ratios(labelled_strings(documents))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined, by start and then kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def without_secrets(documents: DataFrame, ratios: list[float] | None = None) -> DataFrame:
    """The documents, with all their columns, in which no secret is found."""
    ratios = trained_ratios(documents) if ratios is None else ratios
    return documents.where(F.size(secret_spans(F.col("text"), ratios)) == 0)
