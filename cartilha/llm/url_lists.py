"""Match captured URLs against blocklists and allowlists as of fetch time, using only Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    explode_outer,
    floor,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    unix_seconds,
    when,
)

from cartilha.operators.joins import Lookup
from cartilha.session import checkpoint

# In ascending precedence, to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches the scheme, user info, host (group 1), port and path (group 2).
_URL_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_SECONDS_PER_DAY = 86_400
_RULE_KEYS = ("domain", "prefix")


def build_validity_intervals(entries: DataFrame, period_days: int = 30) -> DataFrame:
    """Convert timestamped list entries into ``[valid_from, valid_to)`` intervals for each rule.

    An entry has a ``pattern`` (a domain with an optional path), an ``action`` (``block``,
    ``allow`` or ``remove``), a ``category``, ``listed_at`` and ``expires_at``. It is valid until it
    expires or is superseded by the next entry for its pattern. A null ``valid_to`` is open-ended.

    Entries without a host, a timestamp or a known action are dropped. Timestamp ties are broken by
    action (``block`` over ``allow`` over ``remove``), then latest expiry, then greatest category.
    """
    severity = array_position(lit(list(ACTIONS)), lower("action"))
    expiry = col("expires_at").cast("timestamp")
    sortable_entry = struct(
        severity.alias("severity"),
        expiry.isNull(),
        expiry.alias("expires_at"),
        "category",
    )
    changes = (
        entries.select(
            regexp_replace(_extract_host("pattern"), r"^\*\.", "").alias("domain"),
            _path("pattern").alias("prefix"),
            col("listed_at").cast("timestamp").alias("valid_from"),
            sortable_entry.alias("entry"),
        )
        .dropna(subset=["domain", "valid_from"])
        .filter(col("entry.severity") > 0)
        .groupBy(*_RULE_KEYS, "valid_from")
        .agg(F.max("entry").alias("entry"))
    )
    changes = checkpoint(
        changes.withColumn("period", _period_index("valid_from", period_days))
    )

    # Partition each rule's history by period to avoid skew from frequently updated rules.
    first_changes = changes.groupBy(*_RULE_KEYS, "period").agg(
        F.min("valid_from").alias("opening")
    )
    next_first_change = lead("opening").over(
        Window.partitionBy(*_RULE_KEYS).orderBy("period")
    )
    next_period_lookup = Lookup(
        first_changes.withColumn("opening", next_first_change), [*_RULE_KEYS, "period"]
    )
    period_window = Window.partitionBy(*_RULE_KEYS, "period").orderBy("valid_from")
    replaced_at = coalesce(lead("valid_from").over(period_window), "opening")
    intervals = next_period_lookup.attach(changes).select(
        *_RULE_KEYS,
        element_at(lit(list(ACTIONS)), col("entry.severity").cast("int")).alias(
            "action"
        ),
        "entry.category",
        "valid_from",
        least(replaced_at, "entry.expires_at").alias("valid_to"),
    )
    return intervals.filter((col("action") != "remove") & _is_valid_at("valid_from"))


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
    period_days: int = 30,
) -> DataFrame:
    """Join each capture to the rule in effect for its URL at fetch time and add a ``blocked`` flag.

    A rule matches its domain and all subdomains, and its path prefix matches whole segments only.
    Case, port, query and fragment are ignored. Among active rules, the longest domain takes
    precedence, then the longest path. The output has the id, URL, fetch time and ``host``, plus the
    matching ``rule``, ``action``, ``category``, ``valid_from`` and ``valid_to`` (null if unmatched).

    A capture is unmatched if it has no host or fetch time, or if the list is empty. Captures are
    deduplicated on id, URL and fetch time, with null ids treated as equal. Other columns are
    dropped. ``period_days`` sets the time bucket size for the join and does not affect the result.
    """
    parsed_captures = captures.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        col(fetched_at_col).cast("timestamp").alias("at"),
        _extract_host(url_col).alias("host"),
    )
    capture_domains = parsed_captures.select(
        "*",
        _period_index("at", period_days).alias("period"),
        explode_outer(_domain_suffixes("host")).alias("domain"),
    )
    # Expand each interval only into the periods in which its domain has captures.
    domain_periods = capture_domains.select("domain", "period").distinct()
    last_period = coalesce(_period_index("valid_to", period_days), "period")
    rules = domain_periods.join(
        build_validity_intervals(entries, period_days), "domain"
    ).filter(
        col("period").between(_period_index("valid_from", period_days), last_period)
    )
    # Truncate paths to the depths used by the domain's rules, so prefix matching is an equi-join too.
    depth = (regexp_count("prefix", lit("/")) - 1).alias("depth")
    rules = Lookup(rules, [*_RULE_KEYS, "period"])
    depth_lookup = Lookup(rules.table.select("domain", depth).distinct(), ["domain"])
    truncated_path = call_function(
        "substring_index", _path("url"), lit("/"), col("depth") + 1
    )
    prefix = concat(truncated_path, lit("/"))
    candidates = rules.attach(
        depth_lookup.attach(capture_domains).withColumn("prefix", prefix)
    )

    sortable_rule = struct(
        length("domain"),
        "depth",
        concat("domain", "prefix").alias("rule"),
        *("action", "category", "valid_from", "valid_to"),
    )
    best_matches = candidates.groupBy(*parsed_captures.columns).agg(
        F.max(when(_is_valid_at("at"), sortable_rule)).alias("verdict")
    )
    return best_matches.select(
        col("id").alias(id_col),
        col("url").alias(url_col),
        col("at").alias(fetched_at_col),
        "host",
        *(
            f"verdict.{name}"
            for name in ("rule", "action", "category", "valid_from", "valid_to")
        ),
        col("verdict.action").eqNullSafe("block").alias("blocked"),
    )


def _extract_host(url_col: str) -> Column:
    return nullif(
        btrim(regexp_extract(lower(url_col), _URL_PATTERN, 1), lit(".")), lit("")
    )


def _path(url_col: str) -> Column:
    """Extract the lowercase path, with leading and trailing slashes and no repeated slashes."""
    path = rtrim(regexp_extract(lower(url_col), _URL_PATTERN, 2))
    return regexp_replace(concat(lit("/"), path, lit("/")), "/+", "/")


def _domain_suffixes(host_col: str) -> Column:
    """Return the host and its parent domains, skipping any over the 253-character DNS limit."""
    return regexp_extract_all(host_col, lit(r"(?<![^.])(?=(.{1,253}+)$)"), 1)


def _period_index(timestamp_col: str, period_days: int) -> Column:
    return floor(unix_seconds(timestamp_col) / (period_days * _SECONDS_PER_DAY))


def _is_valid_at(timestamp_col: str) -> Column:
    before_end = col("valid_to").isNull() | (col(timestamp_col) < col("valid_to"))
    return (col("valid_from") <= col(timestamp_col)) & before_end
