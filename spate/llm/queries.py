"""Queries that run each operator with its production settings, as functions of ``(spark, folder)``.

``folder`` contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Tokenizer files
are loaded from ``$TOKENIZER_DIR``. Large outputs are replaced with digests, which can be used to
compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from spate.llm.conversations import repair_conversations
from spate.llm.encoding import encode_documents
from spate.llm.fingerprints import fingerprint_documents
from spate.llm.infilling import fill_in_middle, restore_text
from spate.llm.mixing import SourceMix
from spate.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from spate.llm.neighbours import SearchConfig, find_nearest_neighbours
from spate.llm.packing import pack
from spate.llm.records import read_records, write_records
from spate.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from spate.llm.substrings import find_repeats
from spate.llm.token_counts import count_tokens
from spate.llm.toxicity import ToxicityModel, fit_toxicity
from spate.llm.vocabulary import get_tokenizer_path
from spate.runtime import work_folder

TOXICITY_THRESHOLD = 0.3
REPEAT_WINDOW_WORDS = 20
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
TRAINING_TOKENIZER = "word_bpe_49k.json"
WINDOW = 4096
PACKED_END_ID = 2
RECORD_END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
NUM_SHARDS = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of document ids that are held out for evaluation and excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the labels that are not held out."""
    return fit_toxicity(
        table(spark, folder, "documents"),
        table(spark, folder, "labels").where(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and the passages that contribute to it."""
    scores_df = toxicity_model(spark, folder).score(table(spark, folder, "documents"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training windows that match the corpus's source mix, and return each piece's position."""
    pieces_df = pack(
        table(spark, folder, "documents"),
        get_tokenizer_path(TRAINING_TOKENIZER),
        PACKED_END_ID,
        window=WINDOW,
    )
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 embeddings by inner product, using every 20th id as a query."""
    embeddings_df = table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.where("vec_id % 20 = 0"), embeddings_df, SearchConfig(k=20)
    )


def document_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's closed syncmers, used to compare and align documents."""
    return fingerprint_documents(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        table(spark, folder, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return SourceMix(
        table(spark, folder, "documents"), SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS
    ).report()


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token records to a new shared folder, then read back and summarize each record."""
    path = work_folder(spark, "records")
    write_records(
        table(spark, folder, "documents"),
        path,
        get_tokenizer_path(TRAINING_TOKENIZER),
        RECORD_END_ID,
    )
    return read_records(spark, path).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document, and a digest of the rest."""
    repeats_df = find_repeats(table(spark, folder, "documents"), REPEAT_WINDOW_WORDS)
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return repeats_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's id-based shard and slot, plus its shard after scaling out by one shard."""
    assignments_df = assign_shards(
        table(spark, folder, "documents"), build_uniform_tree(NUM_SHARDS)
    )
    grown_shard = shard_for_key("doc_id", build_uniform_tree(NUM_SHARDS + 1)).alias(
        "grown_shard"
    )
    return assignments_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles have Jaccard similarity >= 0.85, and flag one to keep per group."""
    return find_near_duplicates(
        table(spark, folder, "documents"), NearDuplicateConfig(threshold=0.85)
    )


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    infilled_df = fill_in_middle(table(spark, folder, "documents"))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restore_text(), 256),
    }
    return infilled_df.withColumns(digests).drop("text")


def repaired_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make its roles alternate."""
    return repair_conversations(table(spark, folder, "conversations")).turns


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        table(spark, folder, "documents"),
        get_tokenizer_path(TRAINING_TOKENIZER),
        decoded=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "reused_bytes",
    )
