"""URL filter: host and path rules first, a character model for the rest.

URLs that a rule allows or blocks also train two variable-order Markov models of
characters, one for each verdict. A character's probability after its context is
smoothed by that after the next shorter context, down to a uniform one. URLs
without a rule are judged by the difference of the two log-likelihoods per
character. The threshold is calibrated on the URLs with a rule: it lies midway
between the scores that all but ``LOSS`` of the allowed ones exceed and all but
``LOSS`` of the blocked ones stay below.

Only DataFrame operations are used. Counts cover all URLs; the tables of
contexts stay small beside them. A null URL, or one without ``://``, has an
empty host and path. Null and empty URLs, and all URLs while either verdict has
no example, are allowed. Repeated rows are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.session import saved

#: Length of the longest context together with the character that follows it.
ORDER = 5
LOSS = 0.02
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def first_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule (``host/path``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def windows(url: Column) -> Column:
    """Each character of the URL with the ORDER - 1 characters before it."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), url)
    return F.transform(F.sequence(F.lit(1), F.length(url)), lambda i: F.substring(padded, i, F.lit(ORDER)))


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """log P(allowed) - log P(blocked) of each window's last character.

    counts: window, allow, block, the windows' numbers in URLs of either verdict.
    """
    smoothed = None
    for order in range(1, ORDER + 1):
        grams = (counts.groupBy(F.right("window", F.lit(order)).alias("gram"))
                 .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
                 .withColumn("context", F.left("gram", F.lit(order - 1))))
        contexts = grams.groupBy("context").agg(
            *(f(v).alias(f"{v}_{name}") for v in ("allow", "block")
              for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
        grams = grams.join(contexts, "context")
        if smoothed is None:
            grams = grams.withColumns({"p_allow": F.lit(1 / 256), "p_block": F.lit(1 / 256)})
        else:
            grams = (grams.withColumn("shorter", F.right("gram", F.lit(order - 1)))
                     .join(smoothed.withColumnRenamed("gram", "shorter"), "shorter"))
        blend = lambda v: F.when(F.col(f"{v}_all") == 0, F.col(f"p_{v}")).otherwise(
            (F.col(v) + F.col(f"{v}_kinds") * F.col(f"p_{v}")) / (F.col(f"{v}_all") + F.col(f"{v}_kinds")))
        smoothed = grams.select("gram", blend("allow").alias("p_allow"), blend("block").alias("p_block"))
    return smoothed.select(F.col("gram").alias("window"), (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def judged(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, rule and verdict of every URL; rules map ``host/path`` to allow or block."""
    pages = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"))
    verdict = lambda rule: F.element_at(F.create_map(*(F.lit(x) for r in rules.items() for x in r)), rule)
    urls = saved(pages.where("url <> ''").select("url").distinct()
                 .withColumn("rule", first_rule(rules, host(F.col("url")), path(F.col("url"))))
                 .select("url", verdict(F.col("rule")).alias("by_rule"), F.monotonically_increasing_id().alias("id")),
                 "urls")
    cut = urls.select("id", "by_rule", F.explode(windows(F.col("url"))).alias("window"))
    counts = saved(cut.groupBy("window").agg(*(F.count_if(F.col("by_rule").eqNullSafe(v)).alias(v)
                                               for v in ("allow", "block"))), "windows")
    ratios = saved(likelihood_ratios(counts), "ratios")
    scores = saved(cut.join(ratios, "window").groupBy("id").agg(F.avg("ratio").alias("score")), "url-scores")
    scored = urls.join(scores, "id")
    known = scored.groupBy("by_rule").agg(
        F.percentile_approx("score", F.array(F.lit(LOSS), F.lit(1 - LOSS)), 10_000).alias("ends"))
    ends = {r["by_rule"]: r["ends"] for r in known.collect()}
    both = {"allow", "block"} <= ends.keys()
    threshold = (ends["allow"][0] + ends["block"][1]) / 2 if both else float("-inf")
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    parts = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    return (parts.withColumn("rule", first_rule(rules, F.col("host"), F.col("path")))
            .join(scored.select("url", "score"), "url", "left")
            .select("page_id", "host", "path", "rule", F.coalesce(verdict(F.col("rule")), by_model).alias("verdict"),
                    "score"))
