from fnmatch import fnmatchcase
from random import Random

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    collect_checking_passthrough,
    table,
    add_conflicting_columns,
)
from tests.support.rows import to_multiset, collect_tuples
from wardhouse.llm.url_filter import ALLOW, BLOCK, index_rules, apply_url_rules


def create_rules_df(spark, rows):
    return table(spark, "rule string, verdict string", rows)


def collect_url_verdicts(spark, urls, rules, *columns, **options):
    pages_df = add_conflicting_columns(
        table(spark, "url string", zip(urls))
    ).withColumn("verdict", lit("an older one"))
    return collect_checking_passthrough(
        apply_url_rules(pages_df, create_rules_df(spark, rules), **options),
        "url",
        *columns,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = [
        *[
            ("org/", ALLOW),
            ("Example.org/es/", BLOCK),
            ("example.org/en/1", BLOCK),
            ("ads.example.net", BLOCK),
        ],
        *[
            ("*/a+b(", BLOCK),
            ("com/x", ALLOW),
            ("com/x", BLOCK),
            ("org/", ALLOW),
            (None, BLOCK),
            ("net/", None),
        ],
    ]
    long_path = "/es/" + "deep/" * 20_000
    expected = {
        "HTTP://WWW.Example.ORG/es/A?q=/x#y": (
            "www.example.org",
            "/es/A",
            "Example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "https://exampleXorg/es/": ("examplexorg", "/es/", None, ALLOW),
        "https://example.org?/es/": ("example.org", "", None, ALLOW),
        "https://É.test/example.org/es/": ("É.test", "/example.org/es/", None, ALLOW),
        "https://ads.example.net": ("ads.example.net", "", "ads.example.net", BLOCK),
        "https://ads.example.network/": ("ads.example.network", "/", None, ALLOW),
        "ftp://a.test/a+b(\nc://d": ("a.test", "/a+b(\nc://d", "*/a+b(", BLOCK),
        "https://example.com/xy": ("example.com", "/xy", "com/x", BLOCK),
        f"https://example.org{long_path}": (
            "example.org",
            long_path,
            "Example.org/es/",
            BLOCK,
        ),
        **dict.fromkeys([None, "", "example.org/es/"], ("", "", None, ALLOW)),
    }
    urls = [*expected, *expected]
    actual = collect_url_verdicts(spark, urls, rules, "host", "path", "rule", "verdict")
    assert to_multiset(actual) == to_multiset((url, *expected[url]) for url in urls)


def test_indexed_lookup_matches_brute_force_reference(spark):
    rng = Random(1)

    def join_random_segments(separator: str, choices: list[str]) -> str:
        return separator.join(rng.choices(choices, k=rng.randint(1, 3)))

    literals = ["a", "ab", "b", "b-a"]
    globs = ["a", "ab", "b", "b-a", "*", "a*", "*b"]
    addresses = [
        (join_random_segments(".", literals), "/" + join_random_segments("/", literals))
        for _ in range(300)
    ]
    patterns = [
        (
            join_random_segments(".", globs),
            "/" + join_random_segments("/", globs),
            rng.choice([ALLOW, BLOCK]),
        )
        for _ in range(80)
    ]

    def match_by_brute_force(host: str, path: str) -> tuple:
        matches = [
            (
                len((host_glob + path_glob).replace("*", "")),
                verdict == BLOCK,
                host_glob + path_glob,
                verdict,
            )
            for host_glob, path_glob, verdict in patterns
            if fnmatchcase(f".{host}", f"*.{host_glob}")
            and fnmatchcase(path, f"{path_glob}*")
        ]
        return f"x://{host}{path}", *max(matches, default=(None, BLOCK))[-2:]

    expected = [match_by_brute_force(*address) for address in addresses]
    rules = [(host + path, verdict) for host, path, verdict in patterns]
    assert to_multiset(
        collect_url_verdicts(
            spark,
            [url for url, *_ in expected],
            rules,
            "rule",
            "verdict",
            default=BLOCK,
        )
    ) == to_multiset(expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    counts_df = table(
        spark,
        "token string, count bigint",
        [("example", 90), ("org", 50), ("en", 20), ("1", 1), ("ad", 1)],
    )
    token_by_rule = {
        "example.org/en/1": "en",
        "*ad.example.org": "org",
        "rare.org/": "rare",
        "*/ad*": "",
    }
    assert (
        dict(
            collect_tuples(
                index_rules(
                    create_rules_df(spark, [(rule, BLOCK) for rule in token_by_rule]),
                    counts_df,
                ),
                "rule",
                "token",
            )
        )
        == token_by_rule
    )


def test_handles_empty_url_or_rule_table(spark):
    assert collect_url_verdicts(spark, [], [("org/", BLOCK)], "verdict") == []
    assert collect_url_verdicts(spark, ["http://example.org/"], [], "verdict") == [
        ("http://example.org/", ALLOW)
    ]
