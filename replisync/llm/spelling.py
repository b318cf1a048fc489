"""Words that differ by one character, and the form most of them are written in.

Every word's single edits are generated as hashes and looked up in Bloom filters of
the vocabulary, which all tasks hold: one filter per word length, in blocks of 512
bits, so that a lookup touches one block.  Only edits found there become strings
and are shuffled to an exact join with the vocabulary, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.llm.flat import mixed
from replisync.llm.frames import stored

#: Words per block of 512 bits: about one false hit in 2,000 lookups.
WORDS_PER_BLOCK = 24
LANES = 8
#: Blocks that are sent to all tasks at once (32 MB); a larger vocabulary takes several scans.
BLOCKS_PER_SCAN = 1 << 19
#: Words of this length and more share a filter.
LONG = 64
#: Characters of the vocabulary worked on at a time.
CHARACTERS = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _value(codes: np.ndarray) -> np.ndarray:
    """What a character adds to a word's hash."""
    return mixed(codes.astype(np.uint64) + np.uint64(1))


class _Flat:
    """The characters of many words in one array, with hashes of the words and of all their beginnings."""

    def __init__(self, words: list[str]):
        self.words = words
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        self.place = np.arange(len(self.codes)) - self.starts[self.word]
        self.power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.sizes.max(initial=0), _BASE, np.uint64)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_value(self.codes) * self.power[self.place])])
        self.before = sums[:-1] - sums[self.starts][self.word]
        self.whole = sums[self.starts + self.sizes] - sums[self.starts]


def _probes(key: np.ndarray, size: np.ndarray, first: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block and spread hash of words with hash ``key`` and ``size`` characters."""
    spread, shard = mixed(key), np.minimum(size, LONG)
    return first[shard] + (spread % np.maximum(blocks[shard], 1).astype(np.uint64)).astype(np.int64), mixed(spread ^ _BASE)


def _bit(spread: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((spread >> np.uint64(6 * lane)) & np.uint64(63))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``CHARACTERS``, and one word at least."""
    for batch in batches:
        sizes = np.cumsum([len(w) for w in batch.column("word").to_pylist()])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHARACTERS, "right")))
            yield batch.slice(at, to - at)
            at = to


def _blocks(first: np.ndarray, blocks: np.ndarray):
    """For each word its block and the bits that it sets there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            flat = _Flat(batch.column("word").to_pylist())
            block, spread = _probes(flat.whole, flat.sizes, first, blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), *[pa.array(_bit(spread, lane).view(np.int64)) for lane in range(LANES)]], ["block", *_LANES])

    return run


_LANES = [f"lane{lane}" for lane in range(LANES)]


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The characters in use, each once per piece."""
    for batch in _pieces(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_Flat(batch.column("word").to_pylist()).codes).astype(np.int64))], ["letter"])


def _neighbours(table, low: int, first: np.ndarray, blocks: np.ndarray, alphabet: np.ndarray):
    """Edits of each word that the filters from block ``low`` on hold.

    Of two words that differ by an inserted character, the longer one finds the other
    by leaving it out.  Of two that differ by a replaced one, the word with the
    smaller character finds the other.  So every pair is found once.
    """

    def known(key: np.ndarray, size: np.ndarray) -> np.ndarray:
        block, spread = _probes(key, size, first, blocks)
        bits = table.value
        some = np.flatnonzero((blocks[np.minimum(size, LONG)] > 0) & (block >= low) & (block < low + len(bits)))
        for lane in range(LANES):
            bit = _bit(spread[some], lane)
            some = some[bits[block[some] - low, lane] & bit != 0]
        return some

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            flat = _Flat(batch.column("word").to_pylist())
            value, power, size = _value(flat.codes), flat.power[flat.place], flat.sizes[flat.word]
            word, near = [], []
            # leaving out any of several equal neighbours gives the same word
            once = np.flatnonzero((flat.place == 0) | (flat.codes != np.roll(flat.codes, 1)))
            until = flat.before + value * power
            cut = flat.before + (flat.whole[flat.word] - until) * _INVERSE
            for i in once[known(cut[once], size[once] - 1)]:
                text, at = flat.words[flat.word[i]], flat.place[i]
                word.append(flat.word[i])
                near.append(text[:at] + text[at + 1:])
            rest = flat.whole[flat.word] - value * power
            for character, added in zip(alphabet, _value(alphabet), strict=True):
                smaller = np.flatnonzero(flat.codes < character)
                for i in smaller[known(rest[smaller] + added * power[smaller], size[smaller])]:
                    text, at = flat.words[flat.word[i]], flat.place[i]
                    word.append(flat.word[i])
                    near.append(text[:at] + chr(character) + text[at + 1:])
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(word, pa.int64())), batch.column("n").take(pa.array(word, pa.int64())), pa.array(near, pa.string())],
                                             ["word", "n", "near"])

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that differ by one inserted, deleted or replaced character.

    Each pair comes once, as ``word``, ``n``, ``near``, ``near_n``.  Words must be distinct and not NULL.
    """
    spark = vocabulary.sparkSession
    blocks = np.zeros(LONG + 1, np.int64)
    for size, n in vocabulary.groupBy(F.least(F.char_length("word"), F.lit(LONG))).count().collect():
        blocks[size] = -(-n // WORDS_PER_BLOCK)
    first = np.cumsum(blocks) - blocks
    letters = vocabulary.select("word").mapInArrow(_letters, "letter bigint").distinct().collect()
    alphabet = np.array(sorted(c for c, in letters), np.uint32)
    bits = vocabulary.select("word").mapInArrow(_blocks(first, blocks), "block bigint, " + ", ".join(f"{c} bigint" for c in _LANES))
    bits = bits.groupBy("block").agg(*[F.bit_or(c).alias(c) for c in _LANES])
    found = None
    for low in range(0, max(1, int(blocks.sum())), BLOCKS_PER_SCAN):
        part = bits.where(F.col("block").between(low, low + BLOCKS_PER_SCAN - 1)).toArrow()
        table = np.zeros((min(BLOCKS_PER_SCAN, int(blocks.sum()) - low), LANES), np.uint64)
        for lane, name in enumerate(_LANES):
            table[part.column("block").to_numpy() - low, lane] = part.column(name).to_numpy().view(np.uint64)
        hits = vocabulary.mapInArrow(_neighbours(spark.sparkContext.broadcast(table), low, first, blocks, alphabet), "word string, n bigint, near string")
        found = hits if found is None else found.unionByName(hits)
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms.  Each pass doubles the steps taken."""
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while reached.where("moved").limit(1).count():
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return reached.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """Group the spellings of words, given as one row per occurrence (``word``).

    Words of ``shortest`` characters and ``rarest`` occurrences are compared.  Returns
    one row for each: ``word``, ``n`` (occurrences), ``n_near`` (words that differ by one
    character), ``form`` (the most frequent of them if it is at least twice as frequent,
    the first in character order among equals) with its number ``form_n``, else NULL, and
    ``root`` (where following forms ends, the word itself without a form).

    NULLs are no words.  Without words the result is empty.
    """
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= rarest), "vocabulary")
    pairs = near_words(vocabulary)
    both = F.array(F.struct("word", "n", F.col("near").alias("other"), F.col("near_n").alias("other_n")),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form"))).alias("best")
    near = pairs.select(F.explode(both).alias("p")).select("p.*").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = vocabulary.join(near, "word", "left")
    often = -F.col("best.order") >= 2 * F.col("n")
    decided = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("best.form")).alias("form"),
                                   F.when(often, -F.col("best.order")).alias("form_n")), "spellings")
    roots = _roots(decided.where("form is not null"))
    return decided.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def words_of(text, letters: str = "a-zÀ-ÿ"):
    """The runs of ``letters`` in a text, A-Z lower-cased, as an array.  NULL has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, f"[^{letters}]+"), lambda w: w != "")
