"""Judge web addresses by fixed rules and by the labelled pages of their path template.

The paths of each host form a tree of segments. Segments that vary (numbers, and names
that few pages have) become wildcards, and so do branches whose labelled pages are as
good as those of the branches beside them; only branches that differ keep a name. What
is left are the host's templates, and each is judged by the share of good pages among
its labelled ones, smoothed towards the share of its host and of all hosts.

Pages are counted by address shape first. All later steps join these counts, which are
split further by a salt, so that a host with a third of all pages fits in no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.session import cut_lineage

#: Path levels told apart; what lies deeper is one wildcard.
DEPTH = 4
#: Pages that share a segment before it can keep its name.
LEAST_PAGES = 5
#: Standard errors between the shares of good pages of two branches that differ.
DIFFERENCE = 2.0
#: Labelled pages that the share of the level above counts for.
SMOOTHING = 5.0
SALTS = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules, each a host and the start of a path like ``example.org/en/``, that fits; else null.

    A rule fits its host and all hosts below it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path with a wildcard for every segment that holds a digit, and one for all below ``DEPTH``."""
    named = F.filter(F.split(path, "/"), lambda s: s != "")
    shape = F.transform(F.slice(named, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    return F.array_join(F.when(F.size(named) > DEPTH, F.array_append(shape, F.lit("**"))).otherwise(shape), "/")


def _generalised(counts: DataFrame, level: int) -> DataFrame:
    """``counts`` with a wildcard in ``segments`` at ``level`` wherever the branch has no name of its own."""
    head = F.slice("segments", 1, level)
    totals = [F.sum(c).alias(c) for c in ("pages", "labelled", "good")]
    branches = counts.where(F.size("segments") >= level).groupBy("host", head.alias("head")).agg(*totals)
    above = F.slice("head", 1, level - 1).alias("above")
    parents = branches.groupBy("host", above).agg(*(F.sum(c).alias(f"all_{c}") for c in ("labelled", "good")))
    others, others_good = F.col("all_labelled") - F.col("labelled"), F.col("all_good") - F.col("good")
    share = F.col("all_good") / F.col("all_labelled")
    error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
    differs = F.abs(F.col("good") / F.col("labelled") - others_good / others) > DIFFERENCE * error
    named = (
        branches.where((F.col("pages") >= LEAST_PAGES) & (F.col("labelled") > 0))
        .withColumn("above", above)
        .join(parents, ["host", "above"])
        .where(others > 0)
        .where(differs)
        .select("host", "head", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit(True).alias("named"))
    )
    kept = counts.withColumn("head", head).join(named, ["host", "head", "salt"], "left")
    general = F.transform("segments", lambda s, i: F.when((i == level - 1) & F.col("named").isNull() & (s != "**"), "*").otherwise(s))
    return kept.withColumn("segments", general).drop("head", "named")


def fit_templates(shapes: DataFrame) -> DataFrame:
    """Templates of ``host, shape, salt, good`` rows, one row per page; ``good`` is null for unlabelled pages.

    Returns one row per host, shape and salt that occurs, with its ``template`` and ``purity``
    (0 to 1; null where no page of the host is labelled).
    """
    counts = shapes.groupBy("host", "shape", "salt").agg(
        F.count("*").alias("pages"), F.count("good").alias("labelled"), F.count(F.when(F.col("good"), 1)).alias("good")
    )
    counts = cut_lineage(counts.withColumn("segments", F.filter(F.split("shape", "/"), lambda s: s != "")))
    for level in range(1, DEPTH + 1):
        counts = cut_lineage(_generalised(counts, level))
    counts = counts.withColumn("template", F.concat(F.lit("/"), F.array_join("segments", "/")))
    whole = counts.agg(F.sum("labelled"), F.sum("good")).first()
    prior = ((whole[1] or 0) + 1) / ((whole[0] or 0) + 2)

    def smoothed(good: str, labelled: str, above: Column) -> Column:
        return (F.col(good) + SMOOTHING * above) / (F.col(labelled) + SMOOTHING)

    by_template = counts.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    by_host = by_template.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("good").alias("host_good"))
    purity = F.when(F.col("host_labelled") > 0, smoothed("good", "labelled", smoothed("host_good", "host_labelled", F.lit(prior))))
    judged = by_template.join(by_host, "host").select("host", "template", purity.alias("purity"))
    return counts.select("host", "shape", "salt", "template").join(judged, ["host", "template"])


def judge_urls(
    pages: DataFrame, good: Column, block: Sequence[str] = (), allow: Sequence[str] = (), id_col: str = "page_id", url_col: str = "url", least_purity: float = 0.5
) -> DataFrame:
    """One row per page: ``id, host, path, rule, verdict, template, purity``.

    ``good`` tells of a page whether it is known to be good or bad, and is null for all
    others. The longest rule that fits decides. Where none does, a page is blocked if
    the purity of its template is below ``least_purity``, and allowed without any labelled
    page of its host. Repeated rows and null ids are judged like others; a null url, or
    one without ``://``, has an empty host and path and is judged with others like it.
    Very long urls cost no more than their length.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), good.alias("good"))
    rows = cut_lineage(rows.withColumns({"shape": path_shape(F.col("path")), "salt": F.pmod(F.xxhash64("id", "path"), F.lit(SALTS)).cast("int")}))
    judged = rows.join(fit_templates(rows), ["host", "shape", "salt"], "left")
    rule = matching_rule(F.col("host"), F.col("path"), [*block, *allow])
    by_rule = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    by_template = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return judged.withColumn("rule", rule).select("id", "host", "path", "rule", F.coalesce(by_rule, by_template).alias("verdict"), "template", "purity")
