"""Tests that corpus-wide totals are the same with and without an intermediate relay stage."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tablefollow.llm.arrays import concat_bytes, mix64
from tablefollow.llm.blocks import KEYS_PER_RANGE, Blocks, BlockQuery
from tests.comparing import create_df


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_each_block_receives_global_totals_for_its_keys(spark, fan_out):
    rng = random.Random(0)
    texts = [rng.randbytes(20) + b"\x00" * 10 for _ in range(60)] + [b""]

    def count_keys(block):
        hashes = mix64(concat_bytes(block["data"])[0].astype(np.uint64))
        keys, counts = np.unique(hashes, return_counts=True)
        return keys, [counts]

    def build_totals_table(block, totals):
        values = np.unique(concat_bytes(block["data"])[0]).astype(np.uint64)
        in_key_order = values[np.argsort(mix64(values))].astype(np.int64)
        return pa.table({"byte": in_key_order, "total": totals})

    df = create_df(spark, "data binary", *zip(texts)).repartition(3)
    blocks = replace(Blocks.of(df, block_bytes=90), fan_out=fan_out)
    query = BlockQuery(
        count_keys, (np.add,), np.asarray, 32 * KEYS_PER_RANGE / blocks.n_bytes
    )
    totals_df = blocks.apply(
        build_totals_table, "byte long, total long", blocks.answers(query)
    )

    expected = Counter(b"".join(texts))
    assert set(totals_df.collect()) == set(expected.items())
    assert blocks.census(query) == (len(expected), expected.total())
