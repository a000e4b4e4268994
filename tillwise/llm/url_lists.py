"""Filter URL captures using the blocklist and allowlist entries in effect on their fetch date.

Domain ownership and lists change over time, so historical crawls need a point-in-time lookup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.expressions import bind, matches, coalesce_empty
from tillwise.llm.ordered import as_of_join
from tillwise.operators.frames import alias_columns
from tillwise.sources.storage import checkpoint_as_parquet

# Entry actions in ascending order of precedence, used to resolve same-day entries for a pattern.
ACTIONS = ("remove", "allow", "block")
# Optional scheme and user, host, optional port, then the path up to its query or fragment.
URL_REGEX = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)*+(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"


def _extract_host_labels(url: Column | str) -> Column:
    return matches(
        F.lower(F.regexp_extract(coalesce_empty(url), URL_REGEX, 1)), r"[^.*]+"
    )


def _segments(url: Column | str) -> Column:
    return matches(
        F.rtrim(F.regexp_extract(coalesce_empty(url), URL_REGEX, 2)), "[^/]+"
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries into ``[valid_from, valid_to)`` validity intervals.

    An entry has ``pattern``, ``action``, ``category``, ``listed_on`` and ``expires_on``. A pattern is a host,
    which also matches subdomains, and an optional path, which also matches subpaths. An entry is valid until
    it expires or is superseded by the pattern's next entry; a null ``valid_to`` means it is open-ended. A
    ``remove`` entry only closes the previous interval. Entries without a host, a date or a known action are ignored.
    Same-day entries for a pattern are deduplicated by strictest action, then by latest expiry.
    """
    labels = _extract_host_labels("pattern")
    segments = _segments("pattern")
    expires_on = F.col("expires_on").cast("date")
    action_priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    entry = F.struct(
        action_priority,
        expires_on.isNull(),
        expires_on.alias("expires_on"),
        "action",
        "category",
    )
    daily_entries = (
        entries.filter(
            F.col("action").isin(*ACTIONS)
            & F.isnotnull("listed_on")
            & (F.size(labels) > 0)
        )
        .groupBy(
            *alias_columns(
                pattern=_build_url_pattern(labels, segments),
                n_labels=F.size(labels),
                n_segments=F.size(segments),
                valid_from=F.col("listed_on").cast("date"),
            )
        )
        .agg(F.max(entry).alias("entry"))
    )
    # A pattern has at most one row per day, so the date range bounds the window partition size.
    superseded_on = F.lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    valid_to = F.least("entry.expires_on", superseded_on).alias("valid_to")
    return (
        daily_entries.select("*", "entry.action", "entry.category", valid_to)
        .filter(
            (F.col("action") != "remove")
            & F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
        )
        .drop("entry")
    )


def _candidate_patterns(url: str, max_labels: int, max_segments: int) -> Column:
    """Return all patterns matching ``url``, up to ``max_labels`` host labels and ``max_segments`` path segments."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        host_depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        path_depths = F.sequence(
            F.lit(0), F.least(F.size(segments), F.lit(max_segments))
        )

        def build_host_patterns(n: Column) -> Column:
            return F.transform(
                path_depths,
                lambda m: _build_url_pattern(
                    F.slice(labels, -n, n), F.slice(segments, 1, m)
                ),
            )

        return F.when(
            F.size(labels) > 0, F.flatten(F.transform(host_depths, build_host_patterns))
        )

    return bind(
        _extract_host_labels(url),
        lambda labels: bind(
            _segments(url), lambda segments: build_patterns(labels, segments)
        ),
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each capture's ``capture_id``, ``url``, ``fetched_at``, ``kept`` flag and best-matching entry.

    The entry columns are ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``. Among entries
    valid on the ``fetched_at`` date, the longest host takes precedence, then the longest path. Host matching
    ignores case, user and port. Captures with no matching entry, no host or no fetch time are kept, with null
    entry columns. Duplicate rows are preserved and get the same result.
    """
    intervals = checkpoint_as_parquet(
        build_validity_intervals(entries), "url-intervals"
    )
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    dated_captures = captures.select(
        "capture_id", "url", "fetched_at", F.col("fetched_at").cast("date").alias("day")
    )
    candidates = (
        dated_captures.select("url", "day")
        .dropna()
        .distinct()
        .withColumn(
            "pattern",
            F.explode(_candidate_patterns("url", max_labels or 1, max_segments or 0)),
        )
        .join(intervals, "pattern", "left_semi")
    )
    matched = as_of_join(
        candidates, intervals.withColumn("day", F.col("valid_from")), "pattern", "day"
    )
    entry_columns = [
        "pattern",
        "match.action",
        "match.category",
        "match.valid_from",
        "match.valid_to",
    ]
    best_matches = (
        matched.filter(
            F.isnotnull("match")
            & F.coalesce(F.col("day") < F.col("match.valid_to"), F.lit(True))
        )
        .groupBy("url", "day")
        .agg(
            F.max_by(
                F.struct(*entry_columns), F.struct("match.n_labels", "match.n_segments")
            ).alias("entry")
        )
    )
    is_allowed = ~F.col("entry.action").eqNullSafe("block")
    return dated_captures.join(
        checkpoint_as_parquet(best_matches, "url-verdicts"), ["url", "day"], "left"
    ).select("capture_id", "url", "fetched_at", is_allowed.alias("kept"), "entry.*")
