"""Find credentials in texts: known forms, and strings too random to be words.

A string that no known form covers is judged by the Shannon entropy of a
sliding window over its characters.  Moving the window by one changes the
counts of two characters only, so the entropy is updated from those two.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.llm.frames import packed, unpacked

#: Known forms in reporting order: kind, pattern, group that holds the value, characters it needs.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Character classes of random strings: kind, what the whole string must match, bits per character that are suspicious.
CLASSES = [
    ("random_hex", r"^[0-9a-fA-F]+$", 3.0),
    ("random_lower", r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9+/_=-]+$", 3.5),
    ("random_upper", r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9+/_=-]+$", 3.5),
    ("random_base64", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_=-]+$", 3.6),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
WINDOW = 16
#: Long strings are cut into pieces of so many characters, and matches are placed so many at a time, so that the work grows in proportion.
PIECE, BLOCK = 1000, 256
#: Strings that look random but are no secrets: numbers, UUIDs, ordered alphabets, placeholders, paths of words and numbers.
#: Repeats are possessive (``++``): others take a stack frame for each part of a path.
ALLOWED = (r"^[0-9_=+/-]+$|^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$|(?i)abcdefgh|01234567|example|placeholder|changeme"
           r"|^/?(?:[A-Za-z]++[/_-])++[A-Za-z]*+[0-9]{0,4}$|^[/_=-]*+(?:(?:[A-Za-z]++|[0-9]++)(?:[/_=-]++|$))++$")
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _located(text: Column, pattern: str, group: int, keep) -> Column:
    """Matches of ``pattern`` with their places in code points; ``keep(value)`` says which stay."""
    whole, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.split(text, pattern, -1)
    parts = F.arrays_zip(whole.alias("whole"), values.alias("value"), F.slice(between, 1, F.size(whole)).alias("before"))
    found = "array<struct<start:int,end:int,value:string>>"

    none = F.array().cast(found)

    def block(state: Column, first: Column) -> Column:
        done = F.aggregate(F.slice(parts, first, F.lit(BLOCK)), F.struct(state["at"].alias("at"), none.alias("found")), step)
        # the array binds the result to a name, so that it is computed once
        return F.element_at(F.transform(F.array(done), lambda d: F.struct(d["at"].alias("at"), F.concat(state["found"], F.array(d["found"])).alias("found"))), 1)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["whole"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(keep(part["value"]), F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found}>").alias("found"))
    blocks = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(whole)), F.lit(BLOCK))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(blocks, start, block, lambda s: F.flatten(s["found"]))).otherwise(none)


def _known(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    matches = _located(text, pattern, group, lambda value: F.length(value) >= least)
    return F.transform(matches, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                                                   F.lit(kind).alias("kind"))).cast(SPAN)


def _added_weight(count: int) -> float:
    """How much the sum of ``n * log2(n)`` over a window's characters grows when one comes ``count`` times instead of once less."""
    return count * math.log2(count) - (count - 1) * math.log2(max(1, count - 1)) if count else 0.0


def _random_part(value: Column, least: Column) -> Column:
    """First and last window of ``value`` whose entropy is ``least`` or more, as ``first`` and ``last`` (NULL: none)."""
    weights, most = F.array(*[F.lit(_added_weight(n)) for n in range(WINDOW + 1)]), math.log2(WINDOW)

    def times(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def judged(state: Column) -> list[Column]:
        """``first`` and ``last`` with the window that the state ends with."""
        high = (state["at"] >= WINDOW) & (F.lit(most) - state["total"] / WINDOW >= least)
        return [F.when(high & state["first"].isNull(), state["at"] - WINDOW).otherwise(state["first"]).alias("first"), F.when(high, state["at"]).otherwise(state["last"]).alias("last")]

    def step(state: Column, char: Column) -> Column:
        window, full = state["window"], state["at"] >= WINDOW
        rest = F.when(full, F.substring(window, 2, WINDOW)).otherwise(window)
        gone = F.when(full, F.get(weights, times(window, F.left(window, F.lit(1))))).otherwise(F.lit(0.0))
        total = state["total"] - gone + F.get(weights, times(rest, char) + 1)
        return F.struct((state["at"] + 1).alias("at"), total.alias("total"), F.concat(rest, char).alias("window"), *judged(state))

    none = F.lit(None).cast("int")
    start = F.struct(F.lit(0).alias("at"), F.lit(0.0).alias("total"), F.lit("").alias("window"), none.alias("first"), none.alias("last"))
    return F.aggregate(F.split(value, ""), start, step, lambda state: F.struct(*judged(state)))


def _random_range(value: Column, least: Column) -> Column:
    """:func:`_random_part` of a string of any length, from pieces that overlap by a window less one character."""
    pieces = F.regexp_extract_all(value, F.lit(f".{{1,{PIECE}}}"), F.lit(0))

    def ranges(cut: Column) -> Column:
        def one(piece: Column, i: Column) -> Column:
            before = F.when(i > 0, F.right(F.get(cut, i - 1), F.lit(WINDOW - 1))).otherwise(F.lit(""))
            found = F.transform(F.array(F.concat(before, piece)), lambda text: _random_part(text, least))
            return F.transform(found, lambda f: F.struct((f["first"] + i * PIECE - F.length(before)).alias("first"), (f["last"] + i * PIECE - F.length(before)).alias("last")))

        return F.flatten(F.transform(cut, one))

    every = F.flatten(F.transform(F.array(pieces), ranges))
    return F.element_at(F.transform(F.array(every), lambda all_: F.struct(
        F.array_min(F.transform(all_, lambda r: r["first"])).alias("first"), F.array_max(F.transform(all_, lambda r: r["last"])).alias("last"))), 1)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return the input columns plus ``secrets``: kind, start and end of each span, in code points, end exclusive.

    Spans are sorted by start, then kind in the order of ``FORMS`` and
    ``CLASSES``.  Matches of one form do not overlap each other.  A random part
    of a string is added where no known form covers it and ``ALLOWED`` does not
    match the string.  NULL and empty texts have no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = packed(docs, text=text)
    for rank, (kind, pattern, group, least) in enumerate(FORMS):
        rows = rows.withColumn(kind, _known(F.col("text"), rank, kind, pattern, group, least))
    rows = rows.withColumn("known", F.concat(*[kind for kind, *_ in FORMS]))

    def shape(value: Column) -> Column:
        """Number of the first class that the whole string matches."""
        return F.coalesce(*[F.when(value.rlike(pattern), F.lit(i)) for i, (_, pattern, _) in enumerate(CLASSES)])

    least, names = F.array(*[F.lit(bits) for *_, bits in CLASSES]), F.array(*[F.lit(name) for name, *_ in CLASSES])
    candidates = _located(F.col("text"), CANDIDATE, 0, lambda value: shape(value).isNotNull() & ~value.rlike(ALLOWED))
    shaped = F.transform(candidates, lambda c: F.struct(c["start"].alias("start"), c["value"].alias("value"), shape(c["value"]).alias("shape")))
    judged = F.transform(shaped, lambda c: F.struct(c["start"].alias("start"), c["shape"].alias("shape"), _random_range(c["value"], F.get(least, c["shape"])).alias("part")))
    spans = F.transform(F.filter(judged, lambda c: c["part"]["first"].isNotNull()), lambda c: F.struct(
        (c["start"] + c["part"]["first"]).alias("start"), (c["shape"] + len(FORMS)).alias("rank"), (c["start"] + c["part"]["last"]).alias("end"),
        F.get(names, c["shape"]).alias("kind")).cast(SPAN[6:-1]))
    rows = rows.withColumn("random", spans)
    added = F.filter("random", lambda r: ~F.exists("known", lambda k: (k["start"] <= r["start"]) & (k["end"] >= r["end"])))
    everything = F.array_sort(F.concat(F.col("known"), added))
    return unpacked(rows, secrets=F.transform(everything, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
