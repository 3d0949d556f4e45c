"""Document quality scoring with a small set of interpretable rules over text statistics.

Both the statistics and the learned rules are column expressions, so scoring is a single scan that runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions import let
from milepost.llm.frames import sample_stratified, select_id_and_text, text_or_empty
from milepost.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from milepost.operators.rows import with_column_evaluated_once
from milepost.session import checkpoint

QUALITY_THRESHOLD = 0.5

# Characters expected in ordinary prose. Any other character counts as a symbol.
_PROSE_CHAR_CLASS = r"""\p{L}\p{M}\p{N}\s.,;:'"()\-"""


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of language-independent statistics over a full, non-null ``text``. All are 0 if it is empty."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def duplicate_ratio(items: Column) -> Column:
        return safe_ratio(
            F.size(items) - F.size(F.array_distinct(items)), F.size(items)
        )

    def build_statistics(parts: Column) -> Column:
        words, lines, marks, length = (
            parts[name] for name in ("words", "lines", "marks", "length")
        )

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(marks, f"[^{char_class}]+", ""))

        statistics = {
            "words": F.size(words),
            "characters_per_word": safe_ratio(length, F.size(words)),
            "words_per_line": safe_ratio(F.size(words), F.size(lines)),
            "repeated_words": duplicate_ratio(words),
            "repeated_lines": duplicate_ratio(lines),
            "capitals": safe_ratio(count_chars(r"\p{Lu}"), length),
            "digits": safe_ratio(count_chars(r"\p{N}"), length),
            "symbols": safe_ratio(
                F.length(marks) - count_chars(_PROSE_CHAR_CLASS), length
            ),
            "stops_per_word": safe_ratio(count_chars(".?"), F.size(words)),
        }
        return F.struct(
            *[value.cast("double").alias(name) for name, value in statistics.items()]
        )

    # Strip lowercase letters and spaces once, so each character count only scans the short remainder.
    parts = F.struct(
        F.array_remove(
            F.split(F.replace(text, F.lit("\n"), F.lit(" ")), " "), ""
        ).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.regexp_replace(text, r"[\p{Ll} ]+", "").alias("marks"),
        F.length(text).alias("length"),
    )
    return let(parts, build_statistics)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> RuleEnsemble:
    """Train a classifier on the binary ``quality`` column of ``labels``, joined to documents on ``doc_id``.

    Samples at most ``max_documents`` labelled documents by a hash of their id. Null labels, null ids and labels with
    no matching document are dropped. Duplicate labels and documents that share an id are deduplicated.
    With only one class, or no labels, every text gets the same score; with no labels that score is 0.5.
    """
    docs = select_id_and_text(docs)
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(quality AS int)"
    ).filter("quality IN (0, 1)")
    matched_labels = valid_labels.join(docs, "doc_id", "left_semi").withColumns(
        {"stratum": F.lit(0), "draw": F.xxhash64("doc_id")}
    )
    sampled_labels = sample_stratified(checkpoint(matched_labels), max_documents)
    sample = (
        _with_statistics(docs.join(F.broadcast(sampled_labels), "doc_id"))
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    statistics = {name: sample[name].to_numpy() for name in sample.column_names[2:]}
    return fit_rule_ensemble(statistics, sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``statistics`` for each row, based only on its full text.

    ``score`` is the probability of label 1, and ``predicted`` is 1 when ``score >= 0.5``. Null text is scored as
    empty. Null and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    scored = _with_statistics(select_id_and_text(docs)).withColumn(
        "score", model.probability(F.col("statistics"))
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "statistics",
    )


def drop_low_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Keep the documents that :func:`score_quality` classifies as high quality."""
    docs_with_stats = _with_statistics(
        docs.select(text_or_empty().alias("text"), F.struct("*").alias("row"))
    )
    return docs_with_stats.filter(
        model.probability(F.col("statistics")) >= QUALITY_THRESHOLD
    ).select("row.*")


def _with_statistics(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        df, "statistics", compute_text_statistics(F.col("text"))
    )
