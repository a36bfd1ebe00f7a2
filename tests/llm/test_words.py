"""Test the array helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.tasks import CHUNK_BYTES, iter_chunks, sum_over_tasks
from cartlake.llm.words import Words, rolling_reduce


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é  \x1c\x00\t\n\x0b\f\r", max_size=12), min_size=2)
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts[1:]]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.joined(
        np.arange(len(words.codes)), words.counts()
    ).to_pylist() == list(map(" ".join, expected))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9))
def test_rolling_reduce_computes_window_hashes_and_minimums(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_reduce(np.array(values, np.uint64), window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )
    assert rolling_reduce(np.array(values), window_size, np.minimum).tolist() == list(
        map(min, windows)
    )


def test_chunks_are_size_bounded_and_preserve_all_rows():
    texts = ["x" * (CHUNK_BYTES // 3)] * 7 + [None, "y" * (3 * CHUNK_BYTES), ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len(text or "") for text in chunk[:-1]) <= CHUNK_BYTES for chunk in chunks
    )


@pytest.mark.parametrize("fan_in", [2, 1024])
def test_arrays_are_summed_across_tasks(spark, monkeypatch, fan_in):
    monkeypatch.setattr("cartlake.llm.tasks.FAN_IN", fan_in)
    df = spark.range(100, numPartitions=5).selectExpr("'x' AS text")
    total = sum_over_tasks(
        df,
        lambda batches: sum(map(len, batches)) * np.arange(30_000.0).reshape(3, -1),
        (3, 10_000),
    )
    assert total.ravel().tolist() == (100 * np.arange(30_000)).tolist()
