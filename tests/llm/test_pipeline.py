"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablefollow.llm import packing
from tablefollow.llm.jobs import build_standard_mix
from tablefollow.llm.tokenizing import default_tokenizer_file
from tests.comparing import create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_empty_documents,
    make_edge_case_documents,
    generate_prose,
)


def test_pipeline_removes_injected_duplicates_and_low_quality_text(spark, tmp_path):
    clean_texts = [generate_prose(n, 2000 if n == 0 else 150) for n in range(12)]
    passage = generate_prose(99, 70)
    injected_texts = {
        12: clean_texts[1],
        13: clean_texts[0].replace("the", "THE", 1) + " Amended.",
        14: generate_prose(14, 150).replace(" ", "$$$ "),
        15: "Too short.",
        16: f"{generate_prose(16, 300)}\n{passage}",
        17: f"{generate_prose(17, 300)} {passage}",
    }
    texts = dict(enumerate(clean_texts)) | injected_texts
    rows = [(n, text, "en", "ab"[n != 5], len(text)) for n, text in texts.items()]
    create_df(spark, DOCUMENT_SCHEMA, *rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    tokens_by_copy = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids = tokens_by_copy.setdefault((row["doc_id"], row["row_id"]), [])
        token_ids += np.frombuffer(row["token_ids"], "<u4").tolist()

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = dict(enumerate(clean_texts)) | {
        16: injected_texts[16],
        17: generate_prose(17, 300) + " ",
    }
    assert all(
        tokenizer.decode(token_ids[:-1]) == expected[n]
        for (n, _), token_ids in tokens_by_copy.items()
    )
    copy_counts = Counter(doc_id for doc_id, _ in tokens_by_copy)
    assert copy_counts.pop(5) == 3 and set(copy_counts.values()) == {1}


def test_packing_preserves_mix_order(spark, tmp_path):
    rows = [(n, generate_prose(n, 20), "en", "ab"[n % 5 > 0], 0) for n in range(200)]
    docs = create_df(spark, DOCUMENT_SCHEMA, *rows)
    path = str(tmp_path / "mixed")
    corpus_pipeline.mix_sources(spark, docs, "").write.option(
        "maxRecordsPerFile", 30
    ).parquet(path)
    segments_df = corpus_pipeline.pack_sequences(spark, spark.read.parquet(path), "")
    packed_df = segments_df.filter("start = 0").orderBy("sequence_id", "offset")
    schedule_df = build_standard_mix(docs).schedule().orderBy("position")
    assert (
        packed_df.select("doc_id").collect() == schedule_df.select("doc_id").collect()
    )


def test_packing_is_independent_of_file_layout(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_RANGE", 70)
    doc_ids = [7 * n % 120 for n in range(300)]
    mix = pa.table(
        {"doc_id": doc_ids, "text": [generate_prose(n, 20) for n in doc_ids]}
    )

    def write_and_pack(rows_per_file, first_part):
        mix_dir = tmp_path / str(first_part)
        mix_dir.mkdir()
        for part, start in enumerate(range(0, len(mix), rows_per_file), first_part):
            pq.write_table(
                mix.slice(start, rows_per_file), mix_dir / f"part-{part:05}.parquet"
            )
        docs = spark.read.parquet(str(mix_dir))
        return sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect())

    assert write_and_pack(rows_per_file=300, first_part=0) == write_and_pack(
        rows_per_file=45, first_part=99_997
    )


def test_passage_deduplication_updates_length_and_drops_emptied_documents(spark):
    passage = generate_prose(1, 40)
    rows = [
        (n, text, "en", "a", 7)
        for n, text in enumerate([passage, f"é {passage}", passage], 1)
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, create_df(spark, DOCUMENT_SCHEMA, *rows), ""
    )
    assert sorted(deduplicated_df.collect()) == [rows[0], (2, "é ", "en", "a", 2)]


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    list(zip(dict(corpus_pipeline.STAGES), [7, 8, 12, 24, 13], strict=True)),
)
def test_stage_handles_edge_cases(spark, stage, rows_left):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result = run_stage(spark, make_edge_case_documents(spark), "")
    if stage == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == make_empty_documents(spark).dtypes
    assert len(result.collect()) == rows_left
    assert run_stage(spark, make_empty_documents(spark), "").collect() == []
