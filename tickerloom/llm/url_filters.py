"""Evaluate web captures against the blocklists and allowlists in effect at fetch time.

Each list entry has a *pattern*: a domain, which also matches its subdomains, and an optional path
prefix. Matching ignores the scheme, user info, port, query and fragment, and hosts are
case-insensitive. Lists are versioned by UTC date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count,
    date_from_unix_date,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    last,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    unix_seconds,
    when,
)
from pyspark.sql.types import TimestampType

from tickerloom.llm.staging import Workspace, checkpoint_table
from tickerloom.operators.joins import lookup_join

# Actions in ascending precedence, for entries with the same list, pattern and date.
_ACTIONS = ("remove", "allow", "block")
# Optional scheme and user info, followed by the host, an optional port and the path.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*)"
)
_HOST_PATTERN = r"^(\[[0-9a-f:.]+\]|[\p{L}\p{N}_.-]+)$"
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries to non-overlapping validity intervals per list and pattern.

    ``entries`` has ``list_name``, ``pattern``, a ``listed_on`` date, an ``action`` (block, allow
    or remove) and an optional ``expires_on`` date. An entry is valid until the next entry or its
    expiry, whichever comes first. Same-day ties are broken by action (block > allow > remove),
    then by latest expiry. Entries without a host, a date or a known action are ignored; a null
    list name is treated as a separate list.

    Returns ``list_name``, the canonical ``pattern``, ``action``, ``valid_from`` and the exclusive
    ``valid_to``, which is null for open-ended intervals.
    """
    expiry = col("expires_on") if "expires_on" in entries.columns else lit(None)
    action = lower(trim("action"))
    normalized_df = entries.select(
        "list_name",
        explode(array(_join_host_and_path(*_parse_url(col("pattern"))))).alias(
            "pattern"
        ),
        col("listed_on").cast("date").alias("valid_from"),
        struct(
            array_position(lit(list(_ACTIONS)), action).alias("strength"),
            isnull(expiry).alias("lasting"),
            expiry.cast("date").alias("expiry"),
            action.alias("action"),
        ).alias("entry"),
    ).filter("pattern IS NOT NULL AND valid_from IS NOT NULL AND entry.strength > 0")
    # Deduplicate to one entry per day to bound the window partition of frequently listed patterns.
    daily_df = normalized_df.groupBy("list_name", "pattern", "valid_from").agg(
        F.max("entry").alias("entry")
    )
    window = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    valid_to = least(lead("valid_from").over(window), "entry.expiry").alias("valid_to")
    intervals = daily_df.select(
        "list_name", "pattern", "entry.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)"
    )


def evaluate_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each row's ``url`` against the entries active at its ``fetched_at`` time.

    Returns the input row as the ``capture`` struct, its ``host``, a ``verdict``, the number of
    matching active entries (``n_active``), and the highest-precedence ``rule``, a row of
    :func:`validity_intervals`. Precedence is longest host, then longest path, then block over
    allow. The verdict is ``invalid`` if the URL is null or has no host, ``undated`` if the fetch
    time is null, and otherwise the rule's action, or ``unlisted`` if no rule matches.
    """
    with Workspace(captures.sparkSession) as workspace:
        intervals = workspace.store(validity_intervals(entries))
        max_depths = intervals.select(
            *(F.max(size(part)) for part in _parse_url(col("pattern")))
        )
        max_labels, max_path_depth = max_depths.first()
        sites_df = _extract_sites(captures, max_labels or 1, max_path_depth or 0)
        site_days = workspace.store(
            sites_df.select("site", "day", "labels", "steps").dropna().distinct()
        )
        candidates = site_days.select("site", "day", inline(_covering_patterns()))
        active_rules = workspace.store(
            _lookup_rules_as_of(
                candidates.select("pattern", "day").distinct(), intervals
            )
        )
        resolved_rules = checkpoint_table(
            _resolve_rule_precedence(
                lookup_join(candidates, active_rules, ["pattern", "day"], "inner")
            )
        )
    verdict = (
        when(isnull("site"), "invalid")
        .when(isnull("day"), "undated")
        .otherwise(coalesce("rule.action", lit("unlisted")))
    )
    return lookup_join(sites_df, resolved_rules, ["site", "day"]).select(
        "capture",
        "host",
        verdict.alias("verdict"),
        coalesce("n_active", lit(0)).alias("n_active"),
        "rule",
    )


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that :func:`evaluate_url_rules` marks ``block``, leaving the rest unchanged."""
    return (
        evaluate_url_rules(captures, entries)
        .filter("verdict != 'block'")
        .select("capture.*")
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels (null if there is no host) and path segments."""
    host = lower(btrim(regexp_extract(url, _URL_PATTERN, 1), lit(".")))
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )
    path = btrim(regexp_extract(url, _URL_PATTERN, 2), lit(" \t\r\n"))
    return when(host.rlike(_HOST_PATTERN), labels), array_remove(split(path, "/"), "")


def _join_host_and_path(labels: Column, path_segments: Column) -> Column:
    return concat(
        array_join(labels, "."), array_join(array_prepend(path_segments, ""), "/")
    )


def _extract_sites(
    captures: DataFrame, max_labels: int, max_path_depth: int
) -> DataFrame:
    """Extract each capture's ``day`` and ``site``, its URL truncated to the max pattern depth."""
    labels, path_segments = _parse_url(col("url"))
    url_parts = struct(
        labels.alias("labels"), F.slice(path_segments, 1, max_path_depth).alias("steps")
    )
    day = _fetch_date(captures).alias("day")
    # A generator is evaluated once per row, while Catalyst may inline a plain column many times.
    df = captures.select(struct("*").alias("capture"), day, inline(array(url_parts)))
    depth = least(size("labels"), lit(max_labels))
    df = df.withColumns(
        {"host": array_join("labels", "."), "labels": F.slice("labels", -depth, depth)}
    )
    return df.withColumn("site", _join_host_and_path(col("labels"), col("steps")))


def _covering_patterns() -> Column:
    """Build every combination of a site's domain suffixes and path prefixes."""

    def build_pattern(n_labels: Column, path_depth: Column) -> Column:
        pattern = _join_host_and_path(
            F.slice("labels", -n_labels, n_labels), F.slice("steps", 1, path_depth)
        )
        return struct(
            pattern.alias("pattern"),
            n_labels.alias("n_labels"),
            path_depth.alias("n_steps"),
        )

    def build_domain_patterns(n_labels: Column) -> Column:
        return transform(
            sequence(lit(0), size("steps")), lambda n: build_pattern(n_labels, n)
        )

    return flatten(transform(sequence(lit(1), size("labels")), build_domain_patterns))


def _fetch_date(captures: DataFrame) -> Column:
    if isinstance(captures.schema["fetched_at"].dataType, TimestampType):
        return date_from_unix_date(
            floor(unix_seconds("fetched_at") / 86_400).cast("int")
        )
    return col("fetched_at").try_cast("date")


def _lookup_rules_as_of(lookup_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each list's active ``rule`` for every distinct ``pattern`` and ``day``.

    Lookup keys and intervals are unioned into one timeline per list and pattern, with at most
    two rows per day, and each interval is forward-filled onto the lookup rows that follow it.
    """
    lookups = lookup_keys.join(
        intervals.select("list_name", "pattern").distinct(), "pattern"
    )
    interval_starts = intervals.select(
        "list_name",
        "pattern",
        col("valid_from").alias("day"),
        struct("*").alias("rule"),
    )
    timeline = lookups.unionByName(
        interval_starts, allowMissingColumns=True
    ).withColumn("asks", isnull("rule"))
    window = Window.partitionBy("list_name", "pattern").orderBy("day", "asks")
    filled_df = timeline.withColumn("rule", last("rule", ignorenulls=True).over(window))
    is_active = "rule IS NOT NULL AND (rule.valid_to IS NULL OR day < rule.valid_to)"
    return filled_df.filter("asks").filter(is_active).select("pattern", "day", "rule")


def _resolve_rule_precedence(matches: DataFrame) -> DataFrame:
    precedence = struct(
        "n_labels", "n_steps", col("rule.action") == "block", "rule.list_name"
    )
    return matches.groupBy("site", "day").agg(
        max_by("rule", precedence).alias("rule"), count("*").alias("n_active")
    )
