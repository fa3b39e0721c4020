"""All URLs in these tests are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import collect_sorted_by_id, frame, with_conflicting_columns
from tests.support import assert_same_rows, read_rows, query_duckdb, write_table
from wakeline.llm import queries_sql
from wakeline.llm.queries import LISTED_RULES, url_verdicts
from wakeline.llm.tables import LABELS, PAGES
from wakeline.llm.url_filter import classify_urls, mine_rules

LABELLED_URL_SCHEMA = "url string, unwanted boolean"


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled unwanted if the host has "casino", or the host has "free" and the path has "pills"."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.sample(["casino", "free", "news", "shop", "wiki", "sea"], 2)
        path = rng.sample(["pills", "a", "b", "c", "d"], 2)
        unwanted = "casino" in host or "free" in host and "pills" in path
        rows.append(
            (
                f"https://{'-'.join(host)}.test/{'/'.join(path)}/{rng.randrange(10**6)}",
                unwanted,
            )
        )
    return rows


def reference_association_rules(
    rows: list[tuple[str, bool]], min_support: int, min_confidence: float
) -> dict[frozenset, float]:
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, unwanted in rows:
        parts = zip(("host", "path"), url.removeprefix("https://").split("/", 1))
        tokens = [
            f"{part}:{word}"
            for part, text in parts
            for word in re.findall(r"\w+", text)
        ]
        itemsets = [
            frozenset(subset)
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    rules = {
        rule: count / total_counts[rule]
        for rule, count in unwanted_counts.items()
        if count >= max(min_support, min_confidence * total_counts[rule])
    }
    return {
        rule: confidence
        for rule, confidence in rules.items()
        if not any(other < rule for other in rules)
    }


def test_mined_rules_match_brute_force(spark, either_path):
    rows = [
        (url, unwanted != (index % 40 == 0))
        for index, (url, unwanted) in enumerate(generate_labelled_urls(600, 1))
    ]
    mined_rules = mine_rules(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), least_confidence=0.98
    ).collect()
    expected = reference_association_rules(rows, 10, 0.98)
    assert {
        frozenset(rule.rule_tokens): rule.confidence for rule in mined_rules
    } == pytest.approx(expected)


def test_mines_minimal_rules_of_varying_length(spark):
    paths = [path for size in range(8) for path in combinations("abcdefg", size)]
    rows = [
        (
            "https://h/" + "/".join(path),
            set("abcd") <= set(path) or set("cdefg") <= set(path),
        )
        for path in paths
    ]
    mined_rules = mine_rules(
        spark.createDataFrame(rows * 3, LABELLED_URL_SCHEMA)
    ).collect()
    expected = [[f"path:{word}" for word in rule] for rule in ("abcd", "cdefg")]
    assert sorted(sorted(rule.rule_tokens) for rule in mined_rules) == expected


def test_mined_rules_classify_unseen_urls_and_listed_rules_take_precedence(spark):
    rules_df = mine_rules(
        spark.createDataFrame(generate_labelled_urls(600, 1), LABELLED_URL_SCHEMA)
    )
    rules = sorted(sorted(rule.rule_tokens) for rule in rules_df.collect())
    assert rules == [["host:casino"], ["host:free", "path:pills"]]
    unseen_urls = generate_labelled_urls(200, 2) + [
        ("https://casino.com/", False),
        ("https://sea.net/es/", True),
    ]
    pages_df = frame(
        spark,
        PAGES,
        [
            {"page_id": page_id, "url": url}
            for page_id, (url, _) in enumerate(unseen_urls)
        ],
    )
    blocked = [
        row.verdict == "block"
        for row in collect_sorted_by_id(classify_urls(pages_df, LISTED_RULES, rules_df))
    ]
    assert blocked == [unwanted for _, unwanted in unseen_urls]


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    words = [f"w{index}" for index in range(40)]
    rows = [("https://h/" + "/".join(words), True)] * 12
    rows += [
        ("https://h/" + "/".join(set(words) - {omitted_word}), False)
        for omitted_word in ("w1", "w25", "w9")
    ]
    mined_rules = mine_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA)).collect()
    assert [sorted(rule.rule_tokens) for rule in mined_rules] == [
        ["path:w1", "path:w25", "path:w9"]
    ]


def test_listed_rule_verdicts_match_sql(spark, medium_dir, tmp_path):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://com",
        "x://com?/",
        "x://dotcom/",
        "x://WWW.Example.COM/en/#/a",
    ]
    urls += [
        "x://a.www.example.com/en/a?b://c",
        "x://example.com/EN/",
        "x://ÄB.net/fr/\n",
        "x://a.net:80/es/",
    ]
    pages = read_rows(medium_dir, PAGES) + [
        {"page_id": -1 - index, "url": url} for index, url in enumerate(urls)
    ]
    write_table(tmp_path, PAGES, pages)
    verdicts_df = url_verdicts(
        spark, write_table(tmp_path, LABELS, read_rows(medium_dir, LABELS))
    )
    listed_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(isnull(rule), NULL, verdict) AS verdict"
    )
    assert_same_rows(
        listed_verdicts_df, query_duckdb(str(tmp_path), queries_sql.LISTED_VERDICTS)
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}


def test_blocks_unlisted_urls_using_rules_mined_only_from_labels(spark, tmp_path):
    labelled_urls = generate_labelled_urls(200, 3)
    urls = (
        [url for url, _ in labelled_urls]
        + ["https://a.net/es/x"] * 50
        + ["https://casino.org/", "https://b.net/x/es/"]
    )
    write_table(
        tmp_path,
        PAGES,
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
    )
    labels = [
        {"doc_id": doc_id, "quality": 1, "toxic": int(unwanted)}
        for doc_id, (_, unwanted) in enumerate(labelled_urls)
    ]
    *_, casino_row, benign_row = collect_sorted_by_id(
        url_verdicts(spark, write_table(tmp_path, LABELS, labels))
    )
    assert (
        casino_row.rule,
        casino_row.verdict,
        casino_row.mined_rule,
        benign_row.verdict,
    ) == (None, "block", "host:casino", "allow")


def test_handles_edge_case_rows(spark):
    rows = [("x://casino.spam", True)] * 10 + [
        (None, True),
        ("", False),
        ("x://spam", None),
    ]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA)
    )
    long_url = "x://" + ".".join(map(str, range(50_000))) + ".casino"
    urls = [
        (1, None),
        (2, ""),
        (3, long_url),
        (4, "x://casino.spam"),
        (4, "x://casino.spam"),
        (None, "x://spam"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(urls, "page_id bigint, url string")
    )
    rules_df = mine_rules(labelled_df)
    expected = (
        [("allow", None)] * 2
        + [("block", "host:casino")]
        + [("block", "host:spam")] * 3
    )
    assert [
        (row.verdict, row.mined_rule)
        for row in collect_sorted_by_id(classify_urls(pages_df, [], rules_df))
    ] == expected
    assert {
        row.verdict
        for row in classify_urls(
            pages_df, [], mine_rules(labelled_df.limit(0))
        ).collect()
    } == {"allow"}
    assert classify_urls(pages_df.limit(0), LISTED_RULES, rules_df).isEmpty()
