"""Match URLs against block and allow rules with a sort-merge range join, using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains, and a path is a prefix of all paths below it. The
keys that start with a prefix form an interval, and any two such intervals are nested or disjoint. A sweep line over
the sorted interval endpoints and URL keys pushes each rule when its interval opens and pops it when it closes, so at
each URL the stack holds exactly the matching rules. The first sweep finds the rule hosts that match each URL, and the
second finds the longest matching path under each host. Rules are never broadcast, so the rule table can be as large
as the URL table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkfit.llm.frames import restore_columns, stash_columns, materialize_stage
from shrinkfit.operators.joins import lookup
from shrinkfit.operators.ordering import with_running_totals

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    The host follows the first '://' and ends at '/', '?' or '#', with ASCII letters lowercased; the path then ends at
    '?' or '#'. Both are empty if the URL is null or has no '://'. Duplicate URLs are evaluated once, and all input
    rows are preserved.

    `rules` has `host`, `path` and `verdict` columns. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule takes precedence, then the one with the longer host, then block over allow.
    If no rule matches, `rule` is null and the verdict is `default`. A null rule path matches all paths. Rules with an
    invalid host or verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed_pages = stash_columns(pages, host=_ascii_lower(host), path=path)
    rules = materialize_stage(
        rules.filter(
            F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isin(*VERDICTS)
        )
        .groupBy(
            _ascii_lower(F.col("host")).alias("site"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    urls = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", _reverse_host("host"))
    )
    rule_hosts = rules.select(
        _reverse_host("site").alias("prefix"), F.col("site").alias("entry")
    ).distinct()
    site_path_key = F.concat(_reverse_host("site"), F.lit("/"), "path")
    candidates = _match_prefixes(urls, rule_hosts).withColumn(
        "site", F.explode("stack")
    )
    candidates = candidates.select("host", "path", site_path_key.alias("key"))

    rule = F.concat("site", "path")
    ranked_rule = F.struct(
        F.length(rule).alias("length"),
        F.length("site").alias("depth"),
        rule.alias("rule"),
        "verdict",
    )
    matches = _match_prefixes(
        candidates,
        rules.select(site_path_key.alias("prefix"), ranked_rule.alias("entry")),
    )
    best_matches = materialize_stage(
        matches.groupBy("host", "path").agg(
            F.max(F.element_at("stack", -1)).alias("winner")
        )
    )

    joined = lookup(
        parsed_pages,
        best_matches.select("host", "path", "winner.rule", "winner.verdict"),
        ["host", "path"],
    )
    return restore_columns(
        joined, "host", "path", "rule", verdict=F.coalesce("verdict", F.lit(default))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reverse_host(host_col: str) -> Column:
    """Convert 'www.example.org' to 'org.example.www.'. The trailing dot stops 'example.org' matching 'examples.org'."""
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _match_prefixes(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the points whose `key` starts with any interval's `prefix`, with a `stack` of the matching `entry` values,
    shortest prefix first. Points must be distinct and prefixes unique."""
    # The byte 0xFF never occurs in UTF-8, so the closing endpoint sorts after all keys that start with the prefix.
    endpoints = intervals.selectExpr(
        "stack(2, binary(prefix), 1, binary(prefix) || X'FF', -1) AS (key, step)",
        "entry",
    )
    endpoints = with_running_totals(endpoints, [], ["key"], {"depth": F.col("step")})
    endpoints = materialize_stage(
        endpoints.withColumn("depth", F.expr("int(depth + step)"))
    )
    slot_cols = [
        f"slot_{depth}"
        for depth in range(1, (endpoints.agg(F.max("depth")).first()[0] or 1) + 1)
    ]
    push_exprs = [
        f"if(step > 0 AND depth = {depth}, entry, NULL) AS {slot}"
        for depth, slot in enumerate(slot_cols, 1)
    ]

    payload_cols = [name for name in points.columns if name != "key"]
    point_events = points.select(
        F.col("key").cast("binary"),
        F.xxhash64(*payload_cols).alias("visit"),
        *payload_cols,
    )
    events = endpoints.selectExpr("key", "depth", *push_exprs).unionByName(
        point_events, allowMissingColumns=True
    )
    matched = _forward_fill(events, ["key", "visit"], ["depth", *slot_cols]).filter(
        "visit IS NOT NULL AND depth > 0"
    )
    return matched.select(
        *payload_cols, F.slice(F.array(*slot_cols), 1, F.col("depth")).alias("stack")
    )


def _forward_fill(
    df: DataFrame, order: Sequence[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Replace nulls in `fill_cols` with the last non-null value in a global sort by `order`, with null keys first.

    Rows are range-partitioned on all sort keys, so rows with the same first key may span many tasks. Each partition is
    seeded with the values carried over from earlier partitions, computed from one summary row per partition.
    """
    partitioned = materialize_stage(
        materialize_stage(df)
        .repartitionByRange(*order)
        .withColumn("run", F.spark_partition_id())
    )
    last_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(name)
        for name in fill_cols
    ]
    preceding_partitions = Window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = partitioned.groupBy("run").agg(*last_values)
    carryover = carryover.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(preceding_partitions)
            for name in fill_cols
        }
    )
    running_window = (
        Window.partitionBy("run")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded = partitioned.unionByName(carryover, allowMissingColumns=True)
    return seeded.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(running_window)
            for name in fill_cols
        }
    )
