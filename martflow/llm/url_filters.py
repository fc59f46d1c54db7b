"""URL filtering: host and path rules first, then association rules mined from labelled pages.

Everything here is built from DataFrame functions and Spark's FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.tables import written

#: Marks a training page as bad; no URL token contains a space.
BAD = "is bad"
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.8
#: A combination that fewer labelled pages have may be bad by chance.
MIN_PAGES = 20


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    A rule is a host, a slash and the start of a path.  It fits its host and
    all subdomains, where the path starts with the rule's.
    """
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith(f".{rule[:at]}")) & path.startswith(rule[at:])
        result = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def url_tokens(url: str | Column) -> Column:
    """Distinct words of host and path; numbers are left out, since they name single pages."""
    host, path = url_parts(url)
    return F.array_distinct(F.filter(F.split(F.lower(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+"),
                                     lambda word: (word != "") & ~word.rlike(r"^\p{N}+$")))


def mine_rules(labelled: DataFrame, url_column: str = "url", bad_column: str = "bad",
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mark bad pages: (tokens, confidence, support).

    A combination holds in at least ``min_support`` of the labelled pages and in
    ``MIN_PAGES`` of them, and at least ``min_confidence`` of the pages that have it are bad.  A null URL or label teaches nothing.  A
    combination that contains another rule is dropped.
    """
    baskets = labelled.where(F.col(url_column).isNotNull() & F.col(bad_column).isNotNull()).select(F.concat(
        url_tokens(url_column), F.when(F.col(bad_column), F.array(F.lit(BAD))).otherwise(F.array())).alias("items"))
    baskets = written(baskets, "url-baskets")
    least = max(min_support, min(1.0, MIN_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))) \
        .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    found = written(found, "url-rules")
    # Shorter rules that a rule contains share one of its tokens, so an index from tokens to rules finds them.
    longer = found.select("tokens", F.explode("tokens").alias("token"))
    shorter = found.select(F.col("tokens").alias("inner"), F.col("tokens")[0].alias("token"))
    covered = longer.join(shorter, "token").where((F.size("inner") < F.size("tokens"))
                                                  & (F.size(F.array_except("inner", "tokens")) == 0))
    return found.join(covered.select("tokens").distinct(), "tokens", "left_anti")


def with_verdict(pages: DataFrame, mined: DataFrame, rules: Sequence[tuple[str, str]] = (), url_column: str = "url",
                 id_column: str = "page_id") -> DataFrame:
    """Judge every page: (id, host, path, rule, verdict, tokens), one row per row of ``pages``.

    A host rule decides where one fits, else a mined rule blocks the page, and
    anything else is allowed.  ``tokens`` is the mined combination that matched, if any.  Mined rules are
    reached through an inverted index, from their first token to the rule.  Null URLs have an empty host and path
    and no words.
    """
    host, path = url_parts(url_column)
    index = mined.select(F.col("tokens")[0].alias("word"), "tokens")
    words = pages.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
                         host.alias("host"), path.alias("path"), url_tokens(url_column).alias("words")) \
        .select("*", F.explode_outer("words").alias("word"))
    matched = F.when(F.size(F.array_except("tokens", "words")) == 0, F.col("tokens"))
    judged = words.join(index, "word", "left").groupBy("row", "id", "host", "path").agg(F.min(matched).alias("tokens"))
    fixed = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.withColumn("fixed", fixed).select(
        F.col("id").alias(id_column), "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("tokens").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        "tokens")
