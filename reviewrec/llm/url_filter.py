"""Allow or block pages by URL, without a shuffle.

Site rules match a host and path prefix, and take precedence. If none matches, glob rules are
applied to the canonical URL, which normalises common obfuscations. Both rule types are evaluated
by the automaton in `wildcards`.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    translate,
    try_url_decode,
    when,
)

from reviewrec.functions.expressions import typed_literal, bind_once
from reviewrec.llm.wildcards import escape, first_match

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if "/" in self.host or not self.path.startswith("/"):
            raise ValueError(f"a host has no slash, and a path starts with one: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> tuple[str, str]:
        host_pattern = escape(self.host.encode().lower().decode() + self.path) + "**"
        return host_pattern, "*." + host_pattern


@dataclass(frozen=True)
class GlobRule:
    """Matches URLs whose entire `canonical_url` matches ``pattern``."""

    verdict: str
    pattern: str


# URLs that rarely contain prose: gambling and adult hosts, trackers, account and shopping pages,
# session-specific URLs, and non-text files.
JUNK_PATTERNS = (
    "*casino*/**",
    "*porn*/**",
    "*.xxx/**",
    "ads.*/**",
    "tracker.*/**",
    "**/wp-admin/**",
    "**/login",
    "**/login[/?.]**",
    "**/cart",
    "**/cart[/?]**",
    "**/checkout[/?]**",
    "**[?&;]sessionid=**",
    "**[?&;]jsessionid=**",
    "**[?&]phpsessid=**",
    "**[?&]replytocom=**",
    "*/**.exe",
    "*/**.apk",
    "*/**.zip",
    "*/**.jpg",
    "*/**.png",
    "*/**.gif",
    "*/**.mp[34]",
    "*/**.css",
)
JUNK_RULES = tuple(GlobRule(BLOCK, pattern) for pattern in JUNK_PATTERNS)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to the next ``/``, ``?`` or ``#``."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _percent_decode(part: Column) -> Column:
    """Percent-decode ``part``, preserving plus signs. Malformed input is returned unchanged."""
    return bind_once(
        part, lambda p: coalesce(try_url_decode(regexp_replace(p, r"\+", "%2B")), p)
    )


def _apply_path_segment(segments: Column, segment: Column) -> Column:
    parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
    appended = when(segment.isin("", "."), segments).otherwise(
        array_append(segments, segment)
    )
    return when(segment == "..", parent).otherwise(appended)


def _normalize_path(path: Column) -> Column:
    """Resolve empty, ``.`` and ``..`` segments in ``path``, keeping a directory's trailing slash."""
    segments = aggregate(
        split(path, "/"), array().cast("array<string>"), _apply_path_segment
    )
    trailing_segment = when(path.rlike(r"/\.{0,2}\z"), "")
    resolved = when(
        path.rlike(r"/\.\.?(/|\z)"), concat_ws("/", segments, trailing_segment)
    )
    return regexp_replace(concat(lit("/"), resolved.otherwise(path)), "//+", "/")


def canonical_url(url: Column) -> Column:
    """Return the decoded, lowercased host, path and query; drop scheme, userinfo, port and fragment."""
    host = substring_index(_percent_decode(_extract_url_part(url, 1)), "@", -1)
    host = rtrim(regexp_replace(host, r":\d*\z", ""), lit("."))
    path = bind_once(_percent_decode(url_path(url)), _normalize_path)
    return lower(concat(host, path, _percent_decode(_extract_url_part(url, 3))))


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = JUNK_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to each (page_id, url) row.

    The longest matching site rule takes precedence, with ties broken by rule order. If none
    matches, the first matching glob rule applies, falling back to ``default``.

    Returns (page_id, host, path, rule, verdict, canonical_url, pattern), one row per input row.
    ``rule`` and ``pattern`` identify the matching site and glob rules, or are null. A URL that is
    null or lacks ``://`` has an empty host and path. Other columns are not read, and empty input
    returns no rows.
    """
    sorted_site_rules = sorted(site_rules, key=lambda rule: -len(rule.name))
    site_globs = [
        (pattern, rule) for rule in sorted_site_rules for pattern in rule.patterns()
    ]

    def match_rule(
        text: Column, patterns: list[str], rule_verdicts: list[tuple[str, str]]
    ) -> Column:
        rows = [{"name": name, "verdict": verdict} for name, verdict in rule_verdicts]
        lookup = typed_literal(rows, "array<struct<name: string, verdict: string>>")
        return get(lookup, first_match(text, patterns))

    site_match = match_rule(
        concat("host", "path"),
        [pattern for pattern, _ in site_globs],
        [(rule.name, rule.verdict) for _, rule in site_globs],
    )
    glob_match = match_rule(
        col("canonical_url"),
        [rule.pattern for rule in glob_rules],
        [(rule.pattern, rule.verdict) for rule in glob_rules],
    )
    url = col("url").cast("string")
    url_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "canonical_url": canonical_url(url),
    }
    return (
        pages.select("page_id", "url")
        .withColumns(url_columns)
        .withColumns({"site": site_match, "glob": glob_match})
        .select(
            "page_id",
            "host",
            "path",
            col("site.name").alias("rule"),
            coalesce("site.verdict", "glob.verdict", lit(default)).alias("verdict"),
            "canonical_url",
            col("glob.name").alias("pattern"),
        )
    )
