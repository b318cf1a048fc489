"""Keyed upsert built from joins, for storage formats without MERGE.

Semantics (plain equality on the key columns, update-all and insert-all):

* a key on both sides: every target copy takes all source values, NULLs included;
* a key only in the source: inserted (every copy, if it repeats);
* a key only in the target, or a NULL key: the target row is kept;
* a NULL source key never matches, so the row is inserted on every run;
* a repeated source key that matches the target is ambiguous and refused.

Plan shape: the two sides are compared by their keys alone, and whole rows stay
where they are as long as few of them need singling out.  Rows with a NULL key
bypass the joins (they would otherwise all hash to one shuffle partition).  Kept
target rows are found by their keys, and so are source rows whose key the target
repeats, one for each target copy; all other source rows pass as they are.  Where
the keys of kept rows are too many to broadcast, a bitmap of their hashes decides for
most rows and only the others are shuffled (see :func:`split_by_match`).  Where the
repeated keys are too many, the source's rows are shuffled.
Only inner, semi and anti joins are used, because adaptive execution can split a
skewed partition of those (an outer join cannot be split on its preserved side's
partner), so a key held by a third of the target is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.functions.columns import all_not_null, col, differs, digest
from replisync.operators.align import align_to_schema

_SOURCE_COPIES = "source_copies"
_TARGET_COPIES = "target_copies"
_WORD = "__word"

#: Most keys that a merge broadcasts to find rows by.
BROADCAST_KEYS = 2_000_000


class MergeConflictError(RuntimeError):
    """A repeated source key matches the target, so the upsert is ambiguous."""


def check_keys(df: DataFrame, keys: list[str]) -> list[str]:
    keys = [k for k in keys]
    if not keys:
        raise ValueError("a merge needs at least one key column")
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in {df.columns}")
    return keys


def merge_conflicts(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that repeat in the source and also occur in the target.

    Returns ``keys..., source_copies, target_copies``.  Any row means the
    upsert must not run.  NULL keys never match, so they are never reported.
    """
    keys = check_keys(source, keys)
    check_keys(target, keys)
    repeated = (source.select([col(k) for k in keys]).filter(all_not_null(keys))
                .groupBy([col(k) for k in keys]).agg(F.count(F.lit(1)).alias(_SOURCE_COPIES))
                .filter(F.col(_SOURCE_COPIES) > 1))
    present = (target.select([col(k) for k in keys]).filter(all_not_null(keys))
               .groupBy([col(k) for k in keys]).agg(F.count(F.lit(1)).alias(_TARGET_COPIES)))
    return repeated.join(present, keys, "inner").select(*[col(k) for k in keys],
                                                         _SOURCE_COPIES, _TARGET_COPIES)


def raise_on_conflicts(target: DataFrame, source: DataFrame, keys: list[str],
                       dataset: str | None = None) -> None:
    """Raise :class:`MergeConflictError` when :func:`merge_conflicts` finds a row."""
    found = merge_conflicts(target, source, keys).limit(1).collect()
    if found:
        what = f" into {dataset}" if dataset else ""
        raise MergeConflictError(
            f"merge{what} refused: source key {found[0].asDict()} repeats and matches the target")


def key_copies(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """How often each key without NULL occurs: ``keys..., source_copies, target_copies``."""
    def tagged(df: DataFrame, in_source: int) -> DataFrame:
        return df.filter(all_not_null(keys)).select(*[col(k) for k in keys], F.lit(in_source).alias(_SOURCE_COPIES),
                                                    F.lit(1 - in_source).alias(_TARGET_COPIES))

    return (tagged(target, 0).unionByName(tagged(source, 1)).groupBy(*[col(k) for k in keys])
            .agg(F.sum(_SOURCE_COPIES).alias(_SOURCE_COPIES), F.sum(_TARGET_COPIES).alias(_TARGET_COPIES)))


def split_by_match(target: DataFrame, copies: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Target rows whose key the source surely lacks, and those that only a join can decide; others are left out.

    ``copies`` comes from :func:`key_copies`.  Keys are hashed to the bits of two
    bitmaps, one for keys that the source holds and one for those that it lacks.  A
    bit set in just one of them settles all its rows without a shuffle.  The bitmaps
    have :data:`BROADCAST_KEYS` words of 64 bits.  Both results also have the
    column ``__word``, the word of the row's key.
    """
    word, bit = _place(target, keys)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    held = F.col(_SOURCE_COPIES) > 0
    bitmaps = (copies.filter(F.col(_TARGET_COPIES) > 0).groupBy(word.alias(_WORD))
               .agg(F.bit_or(F.when(held, one).otherwise(0)).alias("__held"), F.bit_or(F.when(held, 0).otherwise(one)).alias("__lacked")))
    marked = target.join(F.broadcast(bitmaps), word == F.col(_WORD)).filter(F.getbit("__lacked", bit) == 1)
    cols = [col(c) for c in target.columns] + [F.col(_WORD)]
    return marked.filter(F.getbit("__held", bit) == 0).select(cols), marked.filter(F.getbit("__held", bit) == 1).select(cols)


def _place(df: DataFrame, keys: list[str]) -> tuple[Column, Column]:
    """The word and the bit in it that a key is hashed to."""
    at = F.pmod(digest(df, keys)[0], F.lit(64 * BROADCAST_KEYS))
    return F.shiftright(at, 6), at.bitwiseAND(63).cast("int")


def rows_without_match(target: DataFrame, source: DataFrame, copies: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key the source lacks, however many; few of them are shuffled."""
    key_cols = [col(k) for k in keys]
    if len(digest(target, keys)) > 2:  # some keys have no hash that agrees whenever they are equal
        return target.join(source.select(key_cols), keys, "left_anti")
    sure, unsure = split_by_match(target, copies, keys)
    # equal keys have equal words; as the word comes from the bitmaps, this join can only follow theirs
    held = source.select(*key_cols, _place(source, keys)[0].alias(_WORD))
    return sure.unionByName(unsure.join(held, [*keys, _WORD], "left_anti")).drop(_WORD)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], *,
                 check: bool = True, dataset: str | None = None) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys`` and return the merged rows.

    The source is aligned to the target's schema by name (reordered and cast;
    extra columns dropped, a missing column is an error).  One small action over
    the key columns only runs first, to choose how rows are found.  With ``check``
    it also is the duplicate guard and raises :class:`MergeConflictError`; nothing
    is computed for the merge then.
    """
    keys = check_keys(target, keys)
    src = align_to_schema(source, target.schema)
    copies = key_copies(target, src, keys)
    only_target = F.col(_SOURCE_COPIES) == 0
    repeated = (F.col(_SOURCE_COPIES) > 0) & (F.col(_TARGET_COPIES) > 1)
    found = copies.agg(F.count_if(only_target).alias("kept"), F.count_if(repeated).alias("repeated"),
                       F.count_if((F.col(_SOURCE_COPIES) > 1) & (F.col(_TARGET_COPIES) > 0)).alias("ambiguous")).first()
    if check and found["ambiguous"]:
        raise_on_conflicts(target, src, keys, dataset)
    cols = target.columns
    keyed = all_not_null(keys)
    key_cols = [col(k) for k in keys]

    target_keyed = target.filter(keyed)
    source_keyed = src.filter(keyed)
    target_keys = target_keyed.select(key_cols)

    if found["kept"] <= BROADCAST_KEYS:
        kept = target_keyed.join(F.broadcast(copies.filter(only_target).select(key_cols)), keys, "left_semi")
    else:
        kept = rows_without_match(target_keyed, source_keyed, copies, keys)
    if found["repeated"] <= BROADCAST_KEYS:
        repeated_keys = F.broadcast(copies.filter(repeated).select(key_cols))
        once = source_keyed.join(repeated_keys, keys, "left_anti")
        per_copy = source_keyed.join(repeated_keys, keys, "left_semi").join(target_keys, keys, "inner")
    else:
        once = source_keyed.join(target_keys, keys, "left_anti")
        per_copy = source_keyed.join(target_keys, keys, "inner")
    return (target.filter(~keyed)
            .unionByName(kept.select([col(c) for c in cols]))
            .unionByName(per_copy.select([col(c) for c in cols]))
            .unionByName(once.select([col(c) for c in cols]))
            .unionByName(src.filter(~keyed)))


def merge_action_counts(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """What :func:`merge_upsert` would do, counted with multiplicity, in one row.

    ``inserted`` source rows with no matching target row (NULL keys included),
    ``updated_changed`` / ``updated_same`` keyed target rows whose source row
    differs / is equal in some column (NULL equal to NULL), ``kept`` keyed
    target rows absent from the source, ``null_key_target`` and
    ``null_key_source`` rows with a NULL key.
    """
    keys = check_keys(target, keys)
    src = align_to_schema(source, target.schema)
    keyed = all_not_null(keys)
    value_cols = [c for c in target.columns if c not in keys]
    # whether a row changed shows in the digest of its values, so the joins carry no values
    values = digest(target, value_cols)
    t = target.filter(keyed).select(*[col(k) for k in keys], *[v.alias(f"__t_{i}") for i, v in enumerate(values)])
    s = src.filter(keyed).select(*[col(k) for k in keys], *[v.alias(f"__s_{i}") for i, v in enumerate(values)])
    changed = F.lit(False)
    for i in range(len(values)):
        changed = changed | differs(F.col(f"__t_{i}"), F.col(f"__s_{i}"))
    key_only_t = t.select(*[col(k) for k in keys])
    key_only_s = s.select(*[col(k) for k in keys])
    names = ["inserted", "updated_changed", "updated_same", "kept", "null_key_target", "null_key_source"]

    def flags(df, **ones):
        return df.select(*[(ones[n] if n in ones else F.lit(0)).alias(n) for n in names])

    both = flags(t.join(s, keys, "inner"), updated_changed=F.when(changed, 1).otherwise(0),
                 updated_same=F.when(changed, 0).otherwise(1))
    inserted = flags(s.join(key_only_t, keys, "left_anti"), inserted=F.lit(1))
    kept = flags(t.join(key_only_s, keys, "left_anti"), kept=F.lit(1))
    flags_all = both.unionByName(inserted).unionByName(kept)
    zero = F.lit(0)
    nulls_t = target.filter(~keyed).select(zero.alias("inserted"), zero.alias("updated_changed"),
                                           zero.alias("updated_same"), zero.alias("kept"),
                                           F.lit(1).alias("null_key_target"), zero.alias("null_key_source"))
    nulls_s = src.filter(~keyed).select(F.lit(1).alias("inserted"), zero.alias("updated_changed"),
                                        zero.alias("updated_same"), zero.alias("kept"),
                                        zero.alias("null_key_target"), F.lit(1).alias("null_key_source"))
    return (flags_all.unionByName(nulls_t).unionByName(nulls_s)
            .agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names]))


def merge_with_deletes(target: DataFrame, source: DataFrame, keys: list[str], *, dataset: str | None = None) -> DataFrame:
    """:func:`merge_upsert` that also removes target rows whose key the source no longer holds.

    Target rows with a NULL key match nothing in the source, so they go too; the
    source's own NULL-key rows are inserted.  The result holds what the source
    holds, with repeated target rows repeated as before.
    """
    held = source.select([col(k) for k in keys]).distinct()
    return merge_upsert(target.join(held, keys, "left_semi").select([col(c) for c in target.columns]), source, keys, dataset=dataset)
