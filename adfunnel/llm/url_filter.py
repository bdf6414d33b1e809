"""Allow or block pages by their url.

Explicit rules decide first. Their verdicts also label the urls that they fit,
and a tree of path templates carries these labels over to all other urls: the
tree of a host has a branch for each path segment, in which variable parts such
as numbers are wildcards. Branches whose share of blocked pages does not differ
significantly from that of the whole are merged. The purity of a branch, its
share of blocked labels smoothed towards the branch above, gives the verdict.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.common import stored
from adfunnel.operators.joins import broadcast_if_bounded

# Path segments that have a level of their own in the tree; the rest is one wildcard.
LEVELS = 3
# Labels that the branch above counts for, when a branch is judged.
SMOOTHING = 10.0
# Standard errors by which a branch must differ to be kept apart.
DISTINCT = 2.0
# From this share of blocked labels on, a template is rejected.
REJECTED = 0.5


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, query or fragment, with
    A-Z in lower case; empty for NULL and for texts that are no url."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def template(path: Column) -> Column:
    """The segments of ``path`` with wildcards for numbers, long identifiers and
    titles, and for all that lies below the last level."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    shaped = F.transform(segments, lambda s: F.when(
        (F.length(s) > 32) | s.rlike("-.*-"), F.lit("*")).otherwise(F.regexp_replace(s, "[0-9]+", "*")))
    deep = F.size(shaped) > LEVELS
    return F.when(deep, F.concat(F.slice(shaped, 1, LEVELS), F.array(F.lit("*")))).otherwise(shaped)


def template_purity(labelled: DataFrame) -> DataFrame:
    """Smoothed share of blocked labels for each (host, template) of ``labelled``,
    whose ``blocked`` is 1, 0 or NULL for a page without label.

    The tree is walked from the root: all pages, hosts, then segments."""
    templates = stored(labelled.groupBy("host", "template").agg(
        F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("b")))
    whole = templates.agg(((F.sum("b") + SMOOTHING / 2) / (F.sum("n") + SMOOTHING)).alias("purity"))
    tree = templates.crossJoin(F.broadcast(whole)).withColumn("branch", F.lit(""))
    for level in range(LEVELS + 2):
        segment = F.col("host") if level == 0 else F.coalesce(F.get("template", F.lit(level - 1)), F.lit(""))
        tree = tree.withColumn("segment", segment)
        sums = [F.sum("n").alias("sum_n"), F.sum("b").alias("sum_b")]
        branches = tree.groupBy("branch", "segment", "purity").agg(*sums)
        expected = F.col("sum_n") * F.col("purity")
        error = F.sqrt(expected * (1 - F.col("purity")) + 0.25)
        apart = F.abs(F.col("sum_b") - expected) > DISTINCT * error
        branches = branches.withColumn("next", F.concat_ws(
            "/", "branch", F.when(apart | F.lit(level == 0), F.col("segment")).otherwise("*")))
        merged = branches.groupBy("next", "purity").agg(
            F.sum("sum_n").alias("all_n"), F.sum("sum_b").alias("all_b"))
        merged = merged.select("next", ((F.col("all_b") + SMOOTHING * F.col("purity"))
                                        / (F.col("all_n") + SMOOTHING)).alias("next_purity"))
        steps = branches.select("branch", "segment", "next").join(merged, "next")
        # Stored, as every level reads the one above several times.
        tree = stored(tree.join(steps, ["branch", "segment"]).select(
            "host", "template", "n", "b", F.col("next").alias("branch"), F.col("next_purity").alias("purity")))
    return tree.select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: its id, host, path, the rule that decides (host and
    path, else NULL), the verdict, and the purity of the url's template.

    Of several rules that fit, the longest wins. NULL and texts that are no url
    have an empty host and path and are judged by the method like all others.
    """
    host, path = F.col("host"), F.col("path")
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path")).withColumn("template", template(path))
    by_length = sorted(rules, key=lambda r: len(r.host + r.path))
    number = reduce(lambda shorter, i: F.when(by_length[i].fits(host, path), i).otherwise(shorter),
                    range(len(by_length)), F.lit(None).cast("int"))
    ruled = urls.withColumn("number", number)
    if rules:
        at = F.col("number")
        ruled = ruled.withColumns({
            "rule": F.get(F.array(*[F.lit(r.host + r.path) for r in by_length]), at),
            "ruling": F.get(F.array(*[F.lit(r.verdict) for r in by_length]), at)})
    else:
        ruled = ruled.withColumns({"rule": F.lit(None).cast("string"), "ruling": F.lit(None).cast("string")})
    purity = template_purity(ruled.select("host", "template", (F.col("ruling") == "block").cast("int").alias("blocked")))
    judged = ruled.join(broadcast_if_bounded(purity.select(
        "host", "template", "purity")), ["host", "template"])
    verdict = F.coalesce("ruling", F.when(F.col("purity") >= REJECTED, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "purity")
