"""Match URLs against allowlists and blocklists with an equi-join on hashes. All processing runs in the JVM."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.tables import typed_literal
from hashmark.toolkit.joins import hint_by_size, null_safe_join

HASH_PREFIX_BYTES = 4
MAX_RULE_SHAPES = 100_000
VERDICTS = ("allow", "block")


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    rule = F.explode(
        F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    ).alias("rule")
    return (
        spark.range(1, numPartitions=1)
        .select(rule)
        .selectExpr("rule[0] verdict", "rule[1] host", "rule[2] path")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_shapes: int = MAX_RULE_SHAPES,
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, the best matching `rule` and its `verdict`.

    A rule has a `host`, a `path` and a `verdict`. It matches its host and all subdomains if its path is a prefix of
    the URL's path. Precedence goes to the longest rule, then the longer host, then block over allow. If no rule
    matches, `rule` is null and the verdict is `default`.

    Each URL is expanded into combinations of host suffix and path prefix. These are joined to the rules on a prefix
    of their SHA-256 digests, and matches are verified against the full digest. The rules are broadcast if small and
    shuffled otherwise, so the list can be any size. Only the distinct rule shapes (host label count, path length)
    are inlined in the query plan; more than `max_shapes` of them raises an error.

    A null URL, or one without `://`, has an empty host and path. Regardless of its length, a URL expands into at
    most one expression per rule shape. Duplicate rows and rows with null ids are preserved, and other columns are
    ignored. A rule with a null path covers its whole host; rules with no host or an unknown verdict are ignored.
    Empty input returns no rows.
    """
    rules = _hash_rules(rules)
    shapes = _collect_rule_shapes(rules, max_shapes)
    urls = pages.select(
        "page_id",
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    expressions = urls.withColumn("digest", F.explode(_expression_digests(shapes)))
    matches = expressions.join(
        hint_by_size(rules),
        # Spark would add a plain equality to the join key. startswith is equivalent, as both digests are 32 bytes.
        (_hash_prefix("digest") == _hash_prefix("rule_digest"))
        & F.startswith("digest", "rule_digest"),
    )
    precedence = F.struct(
        F.length("rule").alias("length"), "n_labels", "verdict", "rule"
    )
    best_matches = matches.groupBy(*urls.columns).agg(F.max(precedence).alias("winner"))
    return null_safe_join(urls, best_matches, urls.columns, "left").select(
        *urls.columns,
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _extract_url_part(group: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group), F.lit("")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    # Hosts never contain "?", so using it as the delimiter keeps distinct (host, path) pairs from colliding.
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _hash_prefix(digest: str) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, HASH_PREFIX_BYTES)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    ).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        _digest(host, path).alias("rule_digest"),
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("is_folder"),
    )


def _collect_rule_shapes(rules: DataFrame, max_shapes: int) -> Column:
    """Collect the distinct (label count, path length) pairs, each flagged 1 if all of its rule paths end in `/`."""
    summary = rules.groupBy("n_labels", "path_length").agg(
        F.bool_and("is_folder").cast("int")
    )
    rows = summary.take(max_shapes + 1)
    if len(rows) > max_shapes:
        raise ValueError(
            f"The rules have over {max_shapes} combinations of host depth and path length."
        )
    return typed_literal([list(row) for row in rows], "array<array<int>>")


def _expression_digests(shapes: Column) -> Column:
    host, path = F.col("host"), F.col("path")
    n_labels = F.length(host) - F.length(F.replace(host, F.lit("."))) + 1

    def matches_shape(shape: Column) -> Column:
        trailing_slash_ok = (shape[2] == 0) | (F.substring(path, shape[1], 1) == "/")
        return (shape[0] <= n_labels) & (shape[1] <= F.length(path)) & trailing_slash_ok

    def hash_expression(shape: Column) -> Column:
        host_suffix = F.call_function("substring_index", host, F.lit("."), -shape[0])
        return _digest(host_suffix, F.left(path, shape[1]))

    return F.transform(F.filter(shapes, matches_shape), hash_expression)
