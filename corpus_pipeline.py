"""Pipeline from raw documents to packed training sequences, built on the :mod:`spate.llm` operators.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents`` and ``labels`` tables. All stages except the last preserve the input columns, regardless
of their names. Texts are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spate.llm import queries
from spate.llm.mixing import SourceMix
from spate.llm.near_duplicates import NearDuplicateConfig, drop_near_duplicates
from spate.llm.packing import pack, build_sequences
from spate.llm.substrings import remove_repeats
from spate.llm.vocabulary import get_tokenizer_path
from spate.runtime import start_session, work_folder, write_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity model trained on the corpus labels.

    Null or empty text is scored as non-toxic. Rows with null or duplicate ids are scored independently.
    """
    return queries.toxicity_model(spark, sf_dir).reject(
        docs, queries.TOXICITY_THRESHOLD
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates (80% overlap of five-word shingles).

    The document with the smallest id (nulls last) is kept, and duplicate rows collapse to one. Null and
    empty texts never match another document and are always kept.
    """
    return drop_near_duplicates(
        docs, NearDuplicateConfig(threshold=0.8, shingle_words=5)
    )


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages after their first occurrence, and drop documents that become empty.

    Documents are ordered by id (nulls last). Null and empty texts pass through unchanged. Rows with
    the same id and text are treated as one document and get the same result.
    """
    return remove_repeats(docs, queries.REPEAT_WINDOW_WORDS)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    One document per source may be truncated to meet the target. Null and empty texts are never sampled,
    a null source forms its own group, and rows with null or duplicate ids are counted separately.
    """
    return SourceMix(
        docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS
    ).documents()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, preserving the source proportions in each sequence.

    Every row is packed regardless of its id, and shuffling separates duplicates. Null or empty text
    yields only the end-of-document token, and long documents span multiple sequences.
    """
    segments_df = pack(
        docs,
        get_tokenizer_path(queries.TRAINING_TOKENIZER),
        queries.PACKED_END_ID,
        window=queries.WINDOW,
    )
    return build_sequences(segments_df, window=queries.WINDOW)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared working directory."""
    work_dir = work_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
