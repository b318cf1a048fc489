"""Remove repeated passages, found as three consecutive lines that occurred before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replisync.llm.frames import packed, unpacked

#: Also ends lines of texts from Windows.
WHITE_SPACE = " \t\r\f\v"


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that lies in a later occurrence of a window of ``window`` lines.

    Windows overlap: each line starts one.  Lines are compared without white
    space at their ends.  The first occurrence, by ``doc_id`` and then position,
    stays; the lines that later occurrences cover, together, are removed.

    Returns the input columns, with ``text`` as it remains, plus ``n_lines`` and
    ``n_removed``.  A NULL text stays NULL with no lines; a text with fewer than
    ``window`` lines has no window and stays as it is, and so does a window of
    blank lines.  Rows that agree in ``doc_id`` and ``text`` count as one
    document, whose copies all stay alike.  A NULL ``doc_id`` sorts first.
    """
    if window < 1:
        raise ValueError("window must be positive")
    key = F.xxhash64(F.lit("row"), F.col("doc_id"), F.col("text"))
    lines = F.split(F.col("text"), "\n", -1)
    trimmed = docs.select(F.col("doc_id").alias("id"), key.alias("key"), F.transform(lines, lambda line: F.trim(line, F.lit(WHITE_SPACE))).alias("lines"))

    def fingerprint(at):
        part = F.slice("lines", at, window)
        return F.struct(at.alias("at"), F.xxhash64(part).alias("h1"), F.hash(part).alias("h2"),
                        (F.array_join(part, "") == "").alias("blank"))

    windows = (trimmed.where(F.size("lines") >= window)
               .select("id", "key", F.explode(F.transform(F.sequence(F.lit(1), F.size("lines") - (window - 1)), fingerprint)).alias("w"))
               .where("not w.blank").select("id", "key", "w.at", "w.h1", "w.h2"))
    firsts = (windows.groupBy("h1", "h2")
              .agg(F.min(F.struct("id", "key", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("h1", "h2", F.col("first.key").alias("first_key"), F.col("first.at").alias("first_at")))
    later = windows.join(firsts, ["h1", "h2"]).where("key <> first_key or at <> first_at")
    covered = later.groupBy("key").agg(F.collect_set("at").alias("starts")).withColumnRenamed("key", "hit_key")

    rows = packed(docs, key=key)
    removed = F.array_distinct(F.flatten(F.transform("starts", lambda at: F.sequence(at, at + (window - 1)))))
    every = F.sequence(F.lit(1), F.size("lines"))
    joined = (rows.join(covered, F.col("key") == F.col("hit_key"), "left").withColumn("lines", F.split("row.text", "\n", -1))
              .withColumn("kept", F.when(F.col("starts").isNotNull(), F.array_except(every, removed))))
    remaining = F.array_join(F.transform("kept", lambda at: F.element_at("lines", at)), "\n")
    n_lines = F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines"))
    return unpacked(joined, text=F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(remaining),
                    n_lines=n_lines, n_removed=F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")))
