"""End-to-end tests for the queries and the corpus pipeline on directories of Parquet tables."""

import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from milepost.llm import queries
from tests.llm import plain
from tests.llm.builders import (
    CONFLICTING_COLUMNS,
    to_multiset,
    make_low_quality_text,
    make_edge_case_rows,
    make_text,
    table,
    with_conflicting_columns,
)

COLUMNS = {
    "documents": "doc_id text lang",
    "pages": "page_id url html",
    "benchmark": "item_id text",
    "labels": "doc_id quality",
}
QUERIES = [
    query
    for query in vars(queries).values()
    if getattr(query, "__module__", None) == queries.__name__
]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def read_rows(folder, table_name, *columns):
    rows = pq.read_table(
        Path(folder, f"{table_name}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_input_tables(spark, folder, **rows_by_table):
    for name, columns in COLUMNS.items():
        pq.write_table(
            with_conflicting_columns(
                table(spark, columns, rows_by_table.get(name, []))
            ).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(sample_dir):
    return str(sample_dir)


@pytest.fixture(scope="module")
def docs(folder):
    return read_rows(folder, "documents", "doc_id", "text")


def test_token_digests(spark, folder, docs):
    sequence = plain.token_sequence(docs, end_id=1)
    assert to_multiset(queries.token_store_round_trip(spark, folder)) == to_multiset(
        (doc_id, start, count, zlib.crc32(plain.packed(ids)))
        for doc_id, start, count, ids in sequence
    )
    assert to_multiset(queries.bpe_round_trip(spark, folder)) == to_multiset(
        (
            doc_id,
            count - 1,
            sha256(plain.packed(ids[:-1])),
            sha256(plain.tokenizer().decode(ids[:-1], False)),
        )
        for doc_id, _, count, ids in sequence
    )


def test_exact_duplicates(spark, folder, docs):
    digests = [sha256(plain.lower_ascii(text)) for _, text in docs]
    expected = [
        (*group_row, digest)
        for group_row, digest in zip(
            plain.exact_duplicate_groups(docs), digests, strict=True
        )
    ]
    assert to_multiset(queries.exact_duplicate_groups(spark, folder)) == to_multiset(
        expected
    )


def test_near_duplicates(spark, folder, docs):
    assert to_multiset(queries.near_duplicate_components(spark, folder)) == to_multiset(
        plain.jaccard_groups(docs)
    )


def test_repeated_passages(spark, folder, docs):
    expected = [
        (*counts, sha256(text))
        for *counts, text in plain.remove_duplicate_substrings(docs, 20)
    ]
    assert to_multiset(queries.repeated_passage_removal(spark, folder)) == to_multiset(
        expected
    )


def test_contamination(spark, folder, docs):
    items = [text.lower() for text, in read_rows(folder, "benchmark", "text")]
    expected = [
        (doc_id, any(item in text.lower() for item in items)) for doc_id, text in docs
    ]
    assert to_multiset(
        queries.benchmark_contamination(spark, folder), "doc_id", "contaminated"
    ) == to_multiset(expected)


def test_warc_round_trip(spark, folder):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_rows(folder, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(html), hashlib.sha1(html).hexdigest(), "response", None)
        for page_id, html in pages
    ]
    assert to_multiset(queries.warc_round_trip(spark, folder)) == to_multiset(expected)


def test_every_url_gets_a_verdict(spark, folder):
    urls = dict(read_rows(folder, "pages", "page_id", "url"))
    verdicts = queries.url_verdicts(spark, folder).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in verdicts)
    assert all((row.rule or "") in urls[row.page_id] for row in verdicts)
    assert {row.verdict for row in verdicts if row.rule is None} == {"allow", "block"}


@pytest.mark.parametrize(
    ("query", "prediction", "name", "truth"),
    [
        (queries.document_languages, "lang_pred", "documents", "lang"),
        (queries.document_quality, "predicted", "labels", "quality"),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, folder, tmp_path, query, prediction, name, truth
):
    labels = dict(read_rows(folder, name, "doc_id", truth))
    result = query(spark, folder).collect()
    is_correct = [
        row[prediction] == labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert all(row.held_out == is_held_out(row.doc_id) for row in result)
    assert len(is_correct) > 100 and sum(is_correct) >= 0.97 * len(is_correct)

    def replace_held_out_labels(table_name, label):
        rows = read_rows(folder, table_name, *COLUMNS[table_name].split())
        return [(*row[:-1], label if is_held_out(row[0]) else row[-1]) for row in rows]

    relabelled_dir = write_input_tables(
        spark,
        tmp_path,
        documents=replace_held_out_labels("documents", "xx"),
        labels=replace_held_out_labels("labels", 0),
    )
    assert to_multiset(query(spark, relabelled_dir)) == to_multiset(result)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_input_tables(spark, tmp_path)).collect() == []


def test_pipeline_applies_each_stage_and_reuses_completed_stages_on_rerun(
    spark, tmp_path, out, monkeypatch
):
    high_quality = {100 + seed: make_text(seed, 150) for seed in range(60)}
    low_quality = {200 + seed: make_low_quality_text(seed) for seed in range(30)}
    injected = {
        300: high_quality[100],
        301: f"{high_quality[101]} ba.",
        302: f"{make_text('x')} {make_text('item', 27)} {make_text('y')}",
    }
    rows = [
        *high_quality.items(),
        *low_quality.items(),
        *injected.items(),
        *make_edge_case_rows(),
    ]
    folder = write_input_tables(
        spark,
        tmp_path,
        documents=[(*row, None) for row in rows],
        labels=[
            (doc_id, int(doc_id in high_quality))
            for doc_id in high_quality | low_quality
        ],
        benchmark=[(1, make_text("item", 27))],
    )
    encoded_df = corpus_pipeline.run(spark, folder, out)

    expected_ids = set(high_quality | low_quality | injected)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {100}, {301}, {302}], strict=False
    ):
        stage_df = spark.read.parquet(f"{out}/{name}/attempt-1")
        expected_ids = expected_ids - dropped_ids
        assert stage_df.columns == ["doc_id", "text", "lang", *CONFLICTING_COLUMNS]
        assert to_multiset(
            stage_df.filter("doc_id BETWEEN 100 AND 999"), "doc_id"
        ) == to_multiset(zip(expected_ids))
    doc_ids, texts = zip(*stage_df.select("doc_id", "text").collect(), strict=True)
    assert [
        list(map(plain.lower_ascii, texts)).count(make_text(seed)) for seed in "abc"
    ] == [1, 1, 1]
    assert to_multiset(encoded_df, "doc_id", "ids") == to_multiset(
        zip(doc_ids, map(plain.packed, plain.token_ids(texts)), strict=True)
    )

    Path(out, "bpe_encoding/attempt-1/_SUCCESS").unlink()
    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES[:-1]]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[-1]]
    )
    assert to_multiset(corpus_pipeline.run(spark, folder, out)) == to_multiset(
        encoded_df
    )
