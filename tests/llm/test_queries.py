"""Test the queries and the corpus pipeline end to end."""

import math
import random
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import expr

import corpus_pipeline
from cartlake import sqlcheck
from cartlake.llm import queries
from cartlake.session import parallel_map
from tests.llm.support import CLASHING_COLUMNS, prose
from tests.support import assert_rows, collect_rows

QUERIES = [
    queries.quality_scores,
    queries.main_texts,
    queries.source_mix,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.nearest_neighbours,
    queries.repeated_lines,
    queries.secret_findings,
]
ID, TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {"doc_id": ID, "text": TEXT, "source": TEXT, "n_chars": ID}
    | dict.fromkeys(CLASHING_COLUMNS, TEXT),
    "labels": {"doc_id": ID, "quality": pa.int32()},
    "benchmark": {"item_id": ID, "text": TEXT},
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sqlcheck.statement(query.__name__))
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_predicts_held_out_quality_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        scored.where("held_out").agg(expr("avg(int(predicted = quality))")).first()[0]
        >= 0.97
    )


def test_language_model_beats_unigram_baseline_on_held_out_text(spark, sample_dir):
    held_out = queries.language_model_scores(spark, sample_dir).where("held_out")
    assert (
        held_out.agg(expr("sum(score - base_score) / sum(n_tokens)")).first()[0] > 0.1
    )


def test_secret_findings_are_listed_and_hashed_in_start_offset_order(spark, tmp_path):
    # Both credentials are fake test values.
    docs = [(1, f"é Token='{'ab' * 12}' AKIA{'Z' * 16}"), (2, None)]
    spans = "assign:2:33,hex:9:33,access:35:55"
    expected = [
        (1, 1, 1, 1, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]
    assert_rows(
        queries.secret_findings(spark, write_tables(tmp_path, documents=docs)), expected
    )


def test_fingerprints_are_formatted_as_16_hex_digits(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, "A\tb"), (2, None), (3, "a B"), (4, "c")]
    )
    ab_hash, c_hash = (xxhash.xxh64_hexdigest(text, 42) for text in ("a b", "c"))
    assert_rows(
        queries.simhash_groups(spark, data_dir),
        [(1, ab_hash, 1), (2, "0" * 16, 2), (3, ab_hash, 1), (4, c_hash, 4)],
    )


def test_source_mix_matches_hand_computed_values(spark, tmp_path):
    """The null source's share is 6 of 12 words, capped at 3 copies of its 1 word. The remaining 9 are split 1:2."""
    docs = [(1, "w " * 8, "a"), (2, "w w w", "b"), (3, "w", None), (4, None, "b")]
    mix = queries.source_mix(spark, write_tables(tmp_path, documents=docs)).drop(
        "copies", "source"
    )
    assert_rows(
        mix,
        [(1, 8, 8, 3.0, 0), (2, 3, 3, 6.0, 6), (3, 1, 1, 3.0, 3), (4, 0, 3, 6.0, 0)],
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_id = next(i for i in range(1000) if crc32(b"%d" % i) % 35 == 30)
    train_id = next(i for i in range(1000) if crc32(b"%d" % i) % 35 == 1)
    data_dir = write_tables(
        tmp_path,
        documents=[(train_id, "a A"), (held_out_id, "a b")],
        labels=[(held_out_id, 0)],
    )
    assert_rows(
        queries.quality_scores(spark, data_dir),
        [(train_id, False, 0.5, 1), (held_out_id, True, 0.5, 1)],
    )
    assert_rows(
        queries.language_model_scores(spark, data_dir).drop("score"),
        [
            (train_id, False, 3, 3, 3, math.log10(3 * 3 * 2 / 6**3)),
            (held_out_id, True, 3, 2, 3, math.log10(3 * 1 * 2 / 6**3)),
        ],
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert not any(
        parallel_map(
            spark,
            lambda query: query(spark, data_dir).collect(),
            [*QUERIES, corpus_pipeline.run],
        )
    )


def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, tmp_path, monkeypatch, capsys
):
    rng = random.Random(12)
    clean = {i: f"{prose(rng, 30)}\n{prose(rng, 30)}" for i in range(100)}
    low_quality = {
        i: prose(rng, 40).upper().replace(" ", "!! ") for i in range(100, 140)
    }
    benchmark_text = prose(rng, 15)
    special_cases = {
        200: f"{prose(rng, 30)}\n{clean[1].splitlines()[0]}.",
        201: clean[2].replace("\n", " "),
        202: f"{prose(rng, 20)} {benchmark_text}",
        203: prose(rng, 100_000),
        204: None,
        205: "",
        None: prose(rng, 30),
    }
    texts = [*(clean | low_quality | special_cases).items(), (3, clean[3])]
    docs = [
        (i, text, ["a", "b", None][(i or 0) % 3], None, *CLASHING_COLUMNS)
        for i, text in texts
    ]
    labels = [(i, int(i in clean)) for i in range(40, 130)]
    data_dir = write_tables(
        tmp_path, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
    )

    mix = collect_rows(corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages"))
    outputs = [
        collect_rows(spark.read.parquet(f"{data_dir}/stages/{name}/*"))
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, line_deduped, deduped, decontaminated, _ = (
        {row[0]: row[1] for row in rows if row[1]} for rows in outputs
    )
    assert filtered == {i: text for i, text in (clean | special_cases).items() if text}
    assert line_deduped == filtered | {200: special_cases[200].splitlines()[0]}
    assert (
        line_deduped.keys() - deduped.keys(),
        deduped.keys() - decontaminated.keys(),
    ) == ({201}, {202})
    assert len({row[0] for row in outputs[2]}) == len(outputs[2])
    assert set(mix) <= set(outputs[3]) and max(map(mix.count, mix)) == 3
    assert all(row[3:] == (len(row[1]), *CLASHING_COLUMNS) for row in mix)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_rows(corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages"), mix)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda master: spark)
    corpus_pipeline.main(["--input", data_dir, "--output", f"{data_dir}/stages"])
    assert f"source_mixing: {len(mix)} documents" in capsys.readouterr().out
