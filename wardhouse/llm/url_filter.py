"""Allow or block URLs using pattern rules, scaling to millions of rules.

Each rule is indexed by one literal token: the one that occurs in the fewest URLs. A URL's tokens are used to look up
a small set of candidate rules, and only those rules' regular expressions are evaluated.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from wardhouse.llm.frames import (
    skew_safe_left_join,
    empty_if_null,
    materialize_and_clean_shuffle,
)
from wardhouse.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN_SEPARATOR = "[^A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the rule's unanchored end, since they may match only part of a URL token.
_WHOLE_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL so that rules with no indexable token are still evaluated.
_CATCH_ALL_TOKEN = ""


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (null if none) and its ``verdict`` (``default`` if none).

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. Both are
    empty if the URL is null or has no ``://``.

    Args:
        rules: ``rule`` and ``verdict`` columns. A rule such as ``example.org/news/`` matches that host and its
            subdomains by path prefix. ``*`` matches any characters within the host or the path. The rule with the
            most non-wildcard characters takes precedence, and block rules win ties. Rules with a null in either
            column are ignored, and duplicates have no effect.
    """
    host, path = (
        regexp_extract(empty_if_null(url_col), _HOST_AND_PATH, group_index)
        for group_index in (1, 2)
    )
    parsed = df.withColumns({"host": _ascii_lower(host), "path": path})
    address = concat("host", "path")
    tokens = array_union(
        split("address", _TOKEN_SEPARATOR), array(lit(_CATCH_ALL_TOKEN))
    )
    postings = (
        parsed.select(address.alias("address"))
        .distinct()
        .withColumn("token", explode(tokens))
    )

    candidates = lookup_join(
        postings,
        index_rules(rules, postings.groupBy("token").count()),
        "token",
        "inner",
    )
    specificity = length(replace("rule", lit("*")))
    best_rule = F.max(
        struct(specificity, col("verdict") == BLOCK, "rule", "verdict")
    ).alias("winner")
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(best_rule)
    )
    joined = skew_safe_left_join(
        parsed, address, best_matches.select("address", "winner.rule", "winner.verdict")
    )
    return joined.withColumn("verdict", coalesce("verdict", lit(default)))


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its ``token`` with the lowest ``count`` in ``token_counts``.

    The index is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    is_host_only = path == ""
    path_regex = when(is_host_only, r"(?:/|\z)").otherwise(
        _wildcard_to_regex(path, ".*")
    )
    regex = concat(
        lit(r"(?s)^(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"), path_regex
    )
    tokens = regexp_extract_all(
        concat(host, when(is_host_only, "/").otherwise(path)), lit(_WHOLE_TOKEN), 0
    )
    valid_rules = rules.select("rule", "verdict").dropna()
    rule_tokens = valid_rules.select(
        "*", regex.alias("regex"), explode_outer(tokens).alias("token")
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    grouped = lookup_join(rule_tokens, token_counts, "token").groupBy(
        "rule", "verdict", "regex"
    )
    return materialize_and_clean_shuffle(
        grouped.agg(coalesce(rarest_token, lit(_CATCH_ALL_TOKEN)).alias("token"))
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.\[\]{}()+?^$|]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
