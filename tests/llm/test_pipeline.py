"""Test each corpus pipeline stage on a synthetic corpus seeded with known cases."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute
from tests.llm.corpus import (
    WORD_BPE,
    documents,
    unpack_token_ids,
    reference_encode,
    edge_case_rows,
    random_words,
    words,
)


def _write_corpus(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(14)
    passage = " ".join(random_words(rng, 60))
    clean = [
        (doc_id, " ".join(random_words(rng, 120)), "abc"[doc_id % 3])
        for doc_id in range(150)
    ]
    # "zorx" is a synthetic stand-in for a toxic term.
    toxic = [
        (doc_id, " ".join([*random_words(rng, 100), "zorx"]), "a")
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[0][1], "b"), (301, f"{clean[1][1]} more", "b")]
    overlapping = [
        (
            doc_id,
            f"own{doc_id} {' '.join(random_words(rng, 80))} last{doc_id} {passage}",
            "c",
        )
        for doc_id in (400, 401)
    ]
    edge_cases = edge_case_rows()
    _write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + overlapping + edge_cases,
        [(row[0], int(row in toxic)) for row in clean + toxic],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = {}
    input_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        results[stage_name] = docs_df.collect()

    def stage_rows(stage_name):
        return Counter(row[:3] for row in results[stage_name])

    def source_sizes(stage_name):
        sizes = Counter()
        for row in results[stage_name]:
            sizes[row.source] += len(words(row.text))
        return dict(sizes)

    assert stage_rows("toxicity") == Counter(
        clean + duplicates + overlapping + edge_cases
    )
    assert stage_rows("toxicity") - stage_rows("near_dedup") == Counter(
        [*duplicates, edge_cases[4], edge_cases[6]]
    )
    assert stage_rows("near_dedup") - stage_rows("substring_dedup") == Counter(
        [overlapping[1]]
    )
    assert stage_rows("substring_dedup") - stage_rows("near_dedup") == Counter(
        [(401, overlapping[1][1].removesuffix(passage), "c")]
    )
    ((truncated_id, truncated_text, _),) = set(stage_rows("mixing")) - set(
        stage_rows("substring_dedup")
    )
    assert truncated_id == 2**62 and edge_cases[10][1].startswith(f"{truncated_text} ")
    assert source_sizes("mixing") == pytest.approx(
        brute.mix_targets(source_sizes("substring_dedup"), (5, 2, 1), 3)
    )
    packed_tokens = Counter(
        token
        for sequence in results["packing"]
        for token in unpack_token_ids(sequence.ids)[: sequence.n_tokens]
    )
    encoded = reference_encode(WORD_BPE, [row.text for row in results["mixing"]])
    assert packed_tokens == Counter(token for ids in encoded for token in [*ids, 2])


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    _write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
