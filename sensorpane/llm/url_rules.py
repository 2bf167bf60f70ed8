"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path prefix, such as ``example.net/en/``.  It fits
the host and all its subdomains where the URL's path starts with the rule's;
of several fitting rules the longest wins, and of equally long ones a blocking
one.  Each distinct URL is expanded into its host suffixes combined with its
path prefixes that end in a slash, as far as the deepest rule goes.  These meet the rules in an equi-join on
the first bytes of a hash, and the full digest and the rest of the rule's path
are confirmed on the few that meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8
#: Bytes of a rule besides its text, and of all rules that are sent to every task;
#: more rules are joined by a shuffle.
ROW_BYTES, BROADCAST_BYTES = 250, 64 << 20


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in ASCII lower case;
    empty for a null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, folder: Column) -> list[Column]:
    digest = F.sha2(F.concat(host, F.lit("\n"), folder), 256)
    return [F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"), digest.alias("digest")]


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _host_suffixes(host: Column, deepest: int) -> Column:
    """Each suffix of the host that has at most ``deepest`` labels."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - deepest + 1), F.size(labels)),
        lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."),
    )


def _folders(path: Column, deepest: int) -> Column:
    """Each prefix of the path that ends in a slash, and the empty one, of at
    most ``deepest`` parts."""
    parts = F.split(_folder(path), "/", deepest + 1)
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(deepest))),
        lambda n: F.array_join(F.concat(F.slice(parts, 1, n - 1), F.array(F.lit(""))), "/"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``, which has a column url.

    ``rules`` has string columns host, path and verdict (allow or block).  Where
    no rule fits, rule is null and the verdict is ``default``; that includes
    null, empty and malformed URLs.  Repeated pages are judged alike and all
    stay.  Columns of ``pages`` named like the added ones are replaced.
    """
    host_depth, path_depth = F.size(F.split("host", r"\.")), F.size(F.split(_folder(F.col("path")), "/"))
    size = F.sum(ROW_BYTES + 2 * F.octet_length(F.concat("host", "path")))
    labels, parts, size = (max(value or 1, 1) for value in rules.agg(F.max(host_depth), F.max(path_depth), size).first())
    rules = rules.select(
        *_keys(F.translate("host", UPPER, LOWER), _folder(F.col("path"))),
        F.col("path").alias("rule_path"),
        F.struct(
            F.length(F.concat("host", "path")).alias("size"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    ).withColumnRenamed("digest", "rule_digest")
    rules = F.broadcast(rules) if size <= BROADCAST_BYTES else rules
    urls = pages.select(F.col("url").alias("judged")).where("judged IS NOT NULL").distinct()
    hosts = urls.select("judged", url_path(F.col("judged")).alias("path"), F.explode(_host_suffixes(url_host(F.col("judged")), labels)).alias("suffix"))
    expressions = hosts.select("judged", "path", "suffix", F.explode(_folders(F.col("path"), parts)).alias("folder"))
    verdicts = (
        expressions.select("judged", "path", *_keys(F.col("suffix"), F.col("folder")))
        .join(rules, "prefix")
        .where("digest = rule_digest AND startswith(path, rule_path)")
        .groupBy("judged")
        .agg(F.max("found").alias("found"))
    )
    pages = pages.drop("host", "path", "rule", "verdict", "judged", "found")
    return pages.join(verdicts, F.col("url") == F.col("judged"), "left").select(
        *[pages[c] for c in pages.columns],
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
