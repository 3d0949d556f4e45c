"""URL filtering with allow/block rules, falling back to a classifier trained on the rule-labeled URLs.

Host names concatenate words, so each letter sequence in a host or path is segmented with the Viterbi algorithm under
a unigram model. These words are the features of a multinomial naive Bayes classifier trained on the URLs that match a
rule. Word counts and learned weights stay in DataFrames and are joined, so neither has a size limit.
"""

import math
from collections.abc import Iterator, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import ColumnOrName
from milepost.llm.frames import Materializer, broadcast_if_small, working_tables
from milepost.operators.rows import skew_safe_join
from milepost.session import checkpoint

MAX_WORD_LENGTH = 24

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*>)"
_MAX_BROADCAST_RULES = 100_000


def count_page_words(pages: DataFrame) -> DataFrame:
    """Return ``word`` and ``count`` for the lowercased letter sequences in the visible text of all pages."""
    words = F.regexp_extract_all(
        F.lower(F.regexp_replace("html", _MARKUP, " ")), F.lit(r"\p{L}+"), 0
    )
    return pages.select(F.explode(words).alias("word")).groupBy("word").count()


def classify_urls(
    pages: DataFrame, rules: DataFrame, word_counts: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Classify every row of ``pages`` as ``allow`` or ``block``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host and all subdomains by path prefix. The longest
    match wins; ties go to the longer host, then to ``block``. An unmatched URL is blocked if ``block_score``, the
    predicted probability, exceeds 0.5. ``word_counts`` has the columns ``word`` and ``count``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and the scored ``tokens``. The host
    follows the first ``://``, with ASCII letters lowercased, and the path ends at ``?`` or ``#``. Both are empty if
    the URL is null, empty or lacks ``://``; such URLs are scored by the class prior alone. URLs are not truncated.
    If no rule matches any URL, all are allowed. Rows with null or duplicate IDs are still classified and counted, and
    empty input gives empty output. Other columns, and rules containing nulls, are ignored.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    # Use a hash as a compact join key, so that a long URL isn't repeated for each of its tokens.
    urls = urls.withColumn("address", F.unhex(F.sha2(F.concat("host", "path"), 224)))
    with working_tables(pages.sparkSession, "url-filter") as materialize:
        addresses = materialize(
            urls.groupBy("address", "host", "path").agg(F.count("*").alias("n_pages"))
        )
        tokens = _tokens(addresses, materialize(word_counts.select("word", "count")))
        url_features = materialize(
            addresses.join(_match_longest_rules(addresses, rules), "address", "left")
            .join(tokens, "address", "left")
            .select(
                "address",
                "n_pages",
                "rule",
                "verdict",
                F.coalesce("tokens", F.array()).alias("tokens"),
            )
        )
        classified = url_features.join(
            _score_naive_bayes(url_features, smoothing, materialize), "address"
        ).selectExpr(
            "address",
            "rule",
            "coalesce(verdict, if(log_odds > 0, 'block', 'allow')) AS verdict",
            "1 / (1 + exp(-log_odds)) AS block_score",
            "tokens",
        )
        return checkpoint(skew_safe_join(urls, classified, "address").drop("address"))


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct non-empty ``name`` with its most likely segmentation into ``words``.

    Each name is joined only to the counts of its own substrings, so no task loads the full vocabulary.
    """
    total_count = word_counts.agg(F.sum("count")).first()[0] or 0
    names = (
        names.filter("name != ''")
        .select("name")
        .distinct()
        .withColumn("name_id", F.xxhash64("name"))
    )
    substring_counts = (
        names.selectExpr(
            "name_id",
            f"explode(regexp_extract_all(name, '(?s)(?=(.{{1,{MAX_WORD_LENGTH}}})).')) AS rest",
        )
        .selectExpr(
            "name_id",
            "explode(transform(sequence(1, length(rest)), n -> left(rest, n))) AS word",
        )
        .join(word_counts.filter("count > 0"), "word")
        .groupBy("name_id")
        .agg(F.collect_set(F.struct("word", "count")).alias("known"))
    )

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                find_best_segmentation(
                    row["name"],
                    {entry["word"]: entry["count"] for entry in row["known"] or []},
                    total_count,
                )
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    return names.join(substring_counts, "name_id", "left").mapInArrow(
        segment, "name string, words array<string>"
    )


def find_best_segmentation(
    name: str, counts: Mapping[str, int], total_count: int
) -> list[str]:
    """Return the split of ``name`` that minimizes the total :func:`word_cost`. Ties go to the longer last word."""
    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        starts = range(max(0, stop - MAX_WORD_LENGTH), stop)
        best.append(
            min(
                (
                    best[start][0] + word_cost(name[start:stop], counts, total_count),
                    start,
                )
                for start in starts
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def word_cost(word: str, counts: Mapping[str, int], total_count: int) -> float:
    """Return the negative log probability of ``word``. Each letter makes an unknown word ten times less likely."""
    return math.log(total_count + 2) - (
        math.log(counts[word]) if word in counts else -len(word) * math.log(10)
    )


def _lower_ascii(text: ColumnOrName) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on host suffixes and return the longest ``rule`` and its ``verdict`` for each matched address."""
    rules = rules.select(
        _lower_ascii("host").alias("domain"), F.col("path").alias("prefix"), "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.expr(
        f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    )
    rule = F.concat("domain", "prefix")
    return (
        addresses.withColumn("domain", F.explode(domains))
        .join(broadcast_if_small(rules, _MAX_BROADCAST_RULES), "domain")
        .filter("startswith(path, prefix)")
        .groupBy("address")
        .agg(
            F.max(
                F.struct(
                    F.length(rule), F.length("domain"), "verdict", rule.alias("rule")
                )
            ).alias("best")
        )
        .select("address", "best.rule", "best.verdict")
    )


def _tokens(addresses: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each address's tokens in order, e.g. ``host:example``. Numbers are normalized to ``0``."""

    def extract_names(part: str) -> Column:
        names = F.regexp_extract_all(
            F.regexp_replace(F.lower(part), "[0-9]+", "0"), F.lit(r"\p{L}+|0"), 0
        )
        return F.transform(
            names, lambda name: F.struct(F.lit(part).alias("part"), name.alias("name"))
        )

    names = addresses.select(
        "address", F.posexplode(F.concat(extract_names("host"), extract_names("path")))
    )
    names = names.select("address", "pos", "col.*")
    return (
        skew_safe_join(names, segment_names(names, word_counts), "name")
        .selectExpr(
            "address",
            "struct(pos, transform(words, word -> concat(part, ':', word)) AS tokens) AS placed",
        )
        .groupBy("address")
        .agg(
            F.flatten(F.sort_array(F.collect_list("placed"))["tokens"]).alias("tokens")
        )
    )


def _score_naive_bayes(
    url_features: DataFrame, smoothing: float, materialize: Materializer
) -> DataFrame:
    """Train naive Bayes on the labeled addresses and return the ``log_odds`` of ``block`` for every address."""
    class_aggs = [
        F.expr(f"sum(if(verdict = '{label}', n_pages, 0)) AS {label}")
        for label in ("block", "allow")
    ]
    labeled = url_features.filter("verdict IS NOT NULL")
    token_counts = materialize(
        labeled.withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(*class_aggs)
    )
    page_counts = labeled.agg(*class_aggs).fillna(0).first()
    totals = (
        token_counts.selectExpr(
            "count(*) + 1 AS kinds", "sum(block) AS block", "sum(allow) AS allow"
        )
        .fillna(0)
        .first()
    )

    def log_likelihood(label: str) -> Column:
        return F.log(
            (F.col(label) + smoothing) / (totals[label] + smoothing * totals["kinds"])
        )

    weights = token_counts.select(
        "token", (log_likelihood("block") - log_likelihood("allow")).alias("weight")
    )
    prior = math.log(
        (page_counts["block"] + smoothing) / (page_counts["allow"] + smoothing)
    )
    return (
        url_features.select("address", F.explode_outer("tokens").alias("token"))
        .join(weights, "token", "left")
        .groupBy("address")
        .agg(
            F.round(prior + F.coalesce(F.sum("weight"), F.lit(0)), 9).alias("log_odds")
        )
    )
