"""Tests for URL rule matching, word segmentation and naive Bayes classification."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from milepost.llm.queries import URL_RULES
from milepost.llm.url_filter import (
    count_page_words,
    classify_urls,
    find_best_segmentation,
    word_cost,
)
from tests.llm.builders import to_multiset, table, with_conflicting_columns

WORD_COUNTS = {
    "best": 50,
    "casino": 9,
    "online": 40,
    "on": 90,
    "line": 20,
    "city": 30,
    "library": 9,
    "bonus": 9,
    "book": 9,
}


def run_url_filter(spark, urls, rules_df):
    pages_df = with_conflicting_columns(table(spark, "page_id url", urls))
    return classify_urls(
        pages_df, rules_df, table(spark, "word count", WORD_COUNTS.items())
    )


def test_applies_longest_matching_rule_and_edge_case_urls_match_none(spark):
    long_segment = "x" * 5_000
    cases = {
        "https://A.Example.ORG/es/1?x=/en/#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/#?": ("com", "/de/", "com/de/", "block"),
        "a://É.com/fr/\nb://c": ("É.com", "/fr/\nb://c", "com/fr/", "allow"),
        f"http://{long_segment}.org/{long_segment}": (
            f"{long_segment}.org",
            f"/{long_segment}",
            "org/",
            "allow",
        ),
        "http://a.org?next=/es/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://aorg/": ("aorg", "/", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    urls = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    result_df = run_url_filter(spark, urls, spark.sql(URL_RULES))
    assert to_multiset(result_df, "page_id", "host", "path", "rule") == to_multiset(
        (page_id, *cases[url][:3]) for page_id, url in urls
    )
    expected_verdicts = [
        (page_id, cases[url][3]) for page_id, url in urls if cases[url][2]
    ]
    assert to_multiset(
        result_df.filter("rule IS NOT NULL"), "page_id", "verdict"
    ) == to_multiset(expected_verdicts)
    assert result_df.filter(
        "verdict IN ('allow', 'block') AND block_score BETWEEN 0 AND 1"
    ).count() == len(urls)


def test_naive_bayes_trained_on_rule_matches_classifies_unseen_hosts(spark):
    host_verdicts = {"bestcasino.test": "block", "onlinebonus.test": "block"}
    host_verdicts |= {"citylibrary.test": "allow", "bestbook.test": "allow"}
    rules = [(host, "", verdict) for host, verdict in host_verdicts.items()]
    rules += [("bestcasino.test", "", "allow"), (None, "", "block")]
    hosts = [
        *host_verdicts,
        "citylibrary.test",
        "casinobonusonline.test",
        "booklibrary.test",
    ]
    urls = [
        (page_id, f"http://{host}/page{page_id}") for page_id, host in enumerate(hosts)
    ]
    rows = sorted(
        run_url_filter(spark, urls, table(spark, "host path verdict", rules)).collect()
    )
    assert rows[-2].tokens == [
        "host:casino",
        "host:bonus",
        "host:online",
        "host:test",
        "path:page",
        "path:0",
    ]
    assert [row.verdict for row in rows] == [
        *host_verdicts.values(),
        "allow",
        "block",
        "allow",
    ]

    training_tokens = {
        label: [row.tokens for row in rows if row.rule and row.verdict == label]
        for label in ("block", "allow")
    }
    counts_by_label = {
        label: Counter(sum(token_lists, []))
        for label, token_lists in training_tokens.items()
    }
    vocab_size = len(counts_by_label["block"] + counts_by_label["allow"]) + 1
    for row in rows:
        block_weight, allow_weight = (
            (len(training_tokens[label]) + 1)
            * math.prod(
                (counts[token] + 1) / (counts.total() + vocab_size)
                for token in row.tokens
            )
            for label, counts in counts_by_label.items()
        )
        assert row.block_score == pytest.approx(
            block_weight / (block_weight + allow_weight)
        )


def test_allows_all_urls_when_rules_and_vocabulary_are_empty(spark):
    pages_df = table(spark, "page_id url", [(1, "http://a.test/b"), (2, None)])
    result_df = classify_urls(
        pages_df, table(spark, "host path verdict", []), table(spark, "word count", [])
    )
    assert to_multiset(result_df, "verdict", "block_score") == to_multiset(
        [("allow", 0.5)] * 2
    )


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 99)
        for _ in range(9)
    }

    def compute_cost(words):
        return sum(word_cost(word, counts, 1000) for word in words)

    for text in ("".join(rng.choices("abc", [5, 5, 1], k=9)) for _ in range(40)):
        segmentations = (
            "".join(map(str.__add__, text, separators)).split()
            for separators in product(("", " "), repeat=len(text))
        )
        best = find_best_segmentation(text, counts, 1000)
        assert "".join(best) == text and compute_cost(best) == pytest.approx(
            min(map(compute_cost, segmentations))
        )


def test_only_visible_words_are_counted(spark):
    html = '<p class="x">Best<br>best é1</p><SCRIPT>var a="</p>";</script><style>p{}</style><!-- ad -->'
    assert to_multiset(
        count_page_words(table(spark, "html", [(html,), (None,), ("",)]))
    ) == to_multiset([("best", 2), ("é", 1)])
