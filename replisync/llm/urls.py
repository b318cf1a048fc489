"""Accept or reject URLs, by rules for hosts and paths and, where none fits, by their characters.

Two variable-order Markov models, one of accepted and one of rejected URLs, predict
each character from up to ``ORDER`` characters before it.  A context seen too rarely
is passed over, and every order is smoothed with the one below.  A URL is judged by
the mean difference of the two log-likelihoods per character, against a threshold
that is calibrated on labelled URLs kept from the models.

All of it is built-in functions.  Scores are looked up once per different window of
characters, not once per URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replisync.llm.frames import packed, stored, unpacked

#: Characters of context at most.
ORDER = 4
#: A context must have been seen this often in both classes together.
SUPPORT = 5
#: Weight of the next lower order, in observations.
WEIGHT = 2.0
#: One in this many labelled URLs calibrates the threshold.
FOLDS = 5
#: Scores are whole millionths, so that sums do not depend on their order.
UNIT = 1_000_000
#: Steps per unit in which thresholds are tried, and the largest one.
STEPS, LARGEST = 100, 8

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stand for the place before a URL and for any character; control characters of URLs are read as spaces.
START, ANY = "\x01", "\x02"


def host_of(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The text from the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or NULL.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _windows(url: Column) -> Column:
    """Each character of a URL with the ``ORDER`` before it."""
    text = F.concat(F.lit(START * ORDER), F.regexp_replace(F.translate(url, UPPER, LOWER), r"\p{Cntrl}", " "))

    def windows(characters: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(characters) - ORDER - 1), lambda i: F.concat(*[F.get(characters, i + k) for k in range(ORDER + 1)]))

    # the outer array binds the characters to a name, so that they are split once
    return F.flatten(F.transform(F.array(F.split(text, "")), windows))


def _keys(window: Column) -> list[tuple[Column, Column]]:
    """For each order, the window's last characters, and the same with any last character."""
    grams = [F.substring(window, -n, n) for n in range(1, ORDER + 2)]
    return [(gram, F.concat(F.substring(gram, 1, n), F.lit(ANY))) for n, gram in enumerate(grams)]


def _counts(windows: DataFrame) -> DataFrame:
    """How often accepted and rejected URLs have each run of up to ``ORDER`` + 1 characters."""
    each = windows.groupBy("window").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    keys = F.array(*[key for pair in _keys(F.col("window")) for key in pair])
    return each.select(F.explode(keys).alias("key"), "accepted", "rejected").groupBy("key").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def _scored(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """The difference of the log-likelihoods of the last character of each different ``window``."""
    keys = F.array(*[F.struct(F.lit(2 * n + k).alias("no"), key.alias("key")) for n, pair in enumerate(_keys(F.col("window"))) for k, key in enumerate(pair)])
    asked = windows.select("window").distinct().select("window", F.explode(keys).alias("k")).select("window", "k.*")
    names = [(n, k, side) for n in range(ORDER + 1) for k in (0, 1) for side in ("accepted", "rejected")]
    found = asked.join(counts, "key", "left").groupBy("window").agg(
        *[F.coalesce(F.max(F.when(F.col("no") == 2 * n + k, F.col(side))), F.lit(0)).alias(f"{side}{n}{k}") for n, k, side in names])

    def likelihood(side: str) -> Column:
        p = F.lit(1 / 256)
        for n in range(ORDER + 1):
            often = (F.col(f"accepted{n}1") + F.col(f"rejected{n}1") >= SUPPORT).cast("int")
            p = (F.col(f"{side}{n}0") * often + WEIGHT * p) / (F.col(f"{side}{n}1") * often + WEIGHT)
        return p

    return found.select("window", F.round(UNIT * F.log(likelihood("accepted") / likelihood("rejected"))).cast("long").alias("gain"))


def _threshold(scores: DataFrame) -> float:
    """The score that parts the labelled URLs (``score``, ``accepted``, ``n``) best, each class counting the same; 0 without both."""
    steps = STEPS * LARGEST
    level = F.greatest(F.lit(-steps), F.least(F.lit(steps), F.floor(F.col("score") * STEPS))).cast("int")
    by_level = {r.level: r for r in scores.groupBy(level.alias("level")).agg(
        F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("good"), F.sum(F.when(~F.col("accepted"), F.col("n")).otherwise(0)).alias("bad")).collect()}
    good, bad = (sum(getattr(r, side) for r in by_level.values()) for side in ("good", "bad"))
    if not good or not bad:
        return 0.0
    below, best = 0.0, []
    for at in range(-steps, steps + 1):
        best.append((below, -abs(at), at))
        if at in by_level:
            below += by_level[at].bad / bad - by_level[at].good / good
    return max(best)[2] / STEPS


def judge_urls(rows: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every row's ``url`` by ``rules``, which map ``host/path`` to ``allow`` or ``block``, or else by its characters.

    URLs that a rule decides are what the character models learn from.  Returns the
    input columns plus ``host``, ``path``, ``rule`` (NULL if none fits), ``score`` (of
    URLs without a rule: above 0, accepted URLs are likelier to be written so) and
    ``verdict``.

    A NULL or empty URL has the score 0.  Where no labelled URL exists, all scores
    are 0, which means ``allow``.  Equal URLs are scored once.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    rows = packed(rows, url=url)
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule = fitting_rule(host, path, rules)
    verdicts = F.lit(None).cast("string")
    for name, verdict in rules.items():
        verdicts = F.when(F.col("rule") == name, F.lit(verdict)).otherwise(verdicts)

    urls = rows.groupBy("url").agg(F.count(F.lit(1)).alias("n")).withColumn("rule", rule).withColumn("accepted", verdicts == "allow")
    held_out = F.pmod(F.xxhash64("url"), F.lit(FOLDS)) == 0
    urls = stored(urls.select(F.monotonically_increasing_id().alias("uid"), "url", "n", "accepted", held_out.alias("held_out")), "urls")
    windows = urls.where("url <> ''").select("uid", "n", "accepted", "held_out", F.explode(_windows(F.col("url"))).alias("window"))
    learned = windows.where("accepted is not null and not held_out")
    counts = stored(_counts(learned.select("window", F.when(F.col("accepted"), F.col("n")).otherwise(0).alias("accepted"), F.when(~F.col("accepted"), F.col("n")).otherwise(0).alias("rejected"))), "url-counts")
    asked = windows.where("accepted is null or held_out")
    gains = stored(_scored(asked, counts), "url-windows")
    means = asked.select("uid", "window").join(gains, "window").groupBy("uid").agg((F.sum("gain") / F.count(F.lit(1)) / UNIT).alias("score"))
    scores = stored(urls.join(means, "uid", "left").select("url", "n", "accepted", F.when(F.col("accepted").isNull() | F.col("held_out"), F.coalesce("score", F.lit(0.0))).alias("score")), "url-scores")
    least = _threshold(scores.where("accepted is not null and score is not null"))
    judged = rows.join(scores.where("accepted is null").select("url", "score"), "url", "left").withColumn("rule", rule)
    return unpacked(judged, host=host, path=path, rule=F.col("rule"), score=F.col("score"),
                    verdict=F.coalesce(verdicts, F.when(F.col("score") >= least, F.lit("allow")).otherwise(F.lit("block"))))
