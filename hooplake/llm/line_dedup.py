"""Remove boilerplate lines repeated across a site's pages: menus, footers, banners and notices.

Line frequency is computed per site, as the fraction of its pages that contain the line. This
detects a small site's footer while preserving a sentence that many sites each quote once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from hooplake.llm.execution import column, stage
from hooplake.operators.joins import join_lookup, join_lookup_salted, estimate_hot_keys

# Number of hash buckets for each site's boilerplate, so a lookup only scans a short array.
_BUCKETS = 256

# Each pattern starts with a literal "<" so the regex engine can skip plain text quickly.
_HIDDEN = r"<(?is:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
_INLINE_TAG = r"</?(?i:a|abbr|b|code|em|i|small|span|strong|sub|sup|u)\b[^<>]*+>"
_TAG = r"<[a-zA-Z/!][^<>]*+>\s*+"
_BREAKS = f"{_TAG}(?:{_TAG})*+"


def drop_boilerplate_lines(
    pages_df: DataFrame,
    ratio: float = 0.05,
    least_pages: int = 5,
    host_column: str = "host",
    text_column: str = "text",
    with_counts: bool = True,
    count_copies: bool = True,
) -> DataFrame:
    """Remove lines that appear on more than ``ratio`` of their host's pages.

    A line must also appear on at least ``least_pages`` pages, or very small sites would lose all
    their content. The text column is overwritten. ``with_counts`` adds or overwrites ``n_lines``
    and ``n_dropped``. Lines are split on line feeds and compared by a 64-bit hash of their trimmed
    text.

    Counts are aggregated map-side and shuffled by host and line, so large hosts do not cause skew.
    A host's number of boilerplate lines is at most its mean lines per page divided by ``ratio``. If
    the boilerplate table is too large to broadcast, the pages of hot hosts are salted for the join.

    A line counts once per page, and every row counts as a page, including duplicates. If
    ``count_copies`` is false, a host's pages with the same set of lines count once, so an article
    served at many URLs is not mistaken for boilerplate. Every row is cleaned and returned in both
    modes.

    Blank lines are always kept. A null text stays null and has no lines, but counts as a page of
    its host. Pages with a null host are left unchanged. Empty input returns an empty DataFrame.
    """
    text = column(text_column)
    lines_df = pages_df.select(
        column(host_column).alias("host"),
        split(text, "\n").alias("lines"),
        struct(*map(column, pages_df.columns)).alias("page"),
    )
    buckets = col("boilerplate")

    def is_content(line: Column) -> Column:
        key = _line_key(line)
        is_boilerplate = array_contains(
            try_element_at(buckets, pmod(key, lit(_BUCKETS))), key
        )
        return ~coalesce(is_boilerplate, lit(False))

    hot_hosts = estimate_hot_keys(lines_df, "host", lines_df.count())
    boilerplate_df = _find_boilerplate(lines_df, ratio, least_pages, count_copies)
    joined_df = join_lookup_salted(lines_df, boilerplate_df, ["host"], hot_hosts)
    cleaned_df = joined_df.select(
        "page", "lines", F.filter("lines", is_content).alias("kept")
    )
    n_lines, n_kept = (coalesce(array_size(name), lit(0)) for name in ("lines", "kept"))
    counts = {"n_lines": n_lines, "n_dropped": n_lines - n_kept} if with_counts else {}
    fields = {
        name: col("page")[name]
        for name in pages_df.columns
        if name.lower() not in counts
    }
    fields |= {text_column: array_join("kept", "\n"), **counts}
    return cleaned_df.select(*(value.alias(name) for name, value in fields.items()))


def _line_key(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def _find_boilerplate(
    lines_df: DataFrame, ratio: float, least_pages: int, count_copies: bool
) -> DataFrame:
    """Return a map from bucket to boilerplate line hashes for each host."""
    # Append a blank line to every page as a sentinel, so its count is the host's page count.
    blank_key = _line_key(lit(""))
    lines = array_append(coalesce("lines", array()), "")
    keys = array_distinct(transform(lines, _line_key)).alias("keys")
    pages_df = lines_df.filter(col("host").isNotNull()).select("host", keys)
    if not count_copies:
        pages_df = pages_df.withColumn("keys", sort_array("keys")).distinct()
    grouped = pages_df.select("host", explode_outer("keys").alias("key")).groupBy(
        "host", "key"
    )
    with stage(
        grouped.count().filter(col("count") >= least_pages), "lines"
    ) as repeated_df:
        totals_df = repeated_df.filter(col("key") == blank_key).selectExpr(
            "host", "count AS pages"
        )
        frequencies_df = join_lookup(
            repeated_df.filter(col("key") != blank_key), totals_df, ["host"]
        )
        buckets_df = (
            frequencies_df.filter(col("count") / col("pages") > ratio)
            .groupBy("host", pmod("key", lit(_BUCKETS)).alias("bucket"))
            .agg(collect_list("key").alias("keys"))
        )
        keys_by_bucket = map_from_entries(collect_list(struct("bucket", "keys")))
        return stage(
            buckets_df.groupBy("host").agg(keys_by_bucket.alias("boilerplate")), "hosts"
        ).rows


def url_host(url: Column) -> Column:
    """Extract a URL's lowercase host without user info or port, or null if it has no host."""
    authority = (
        r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return nullif(lower(regexp_extract(url, authority, 1)), lit(""))


def html_to_lines(html: Column) -> Column:
    """Extract text from HTML with one line per block element, for line-level deduplication."""
    visible_html = regexp_replace(regexp_replace(html, _HIDDEN, ""), _INLINE_TAG, "")
    return btrim(regexp_replace(visible_html, _BREAKS, "\n"), lit("\n"))
