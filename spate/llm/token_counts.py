"""Exact token counts with a fast path for single-token words.

Most words in a text are single vocabulary entries. Vocabulary membership alone is not sufficient,
though, because the BPE merges may tokenize a word differently. Every vocabulary string is therefore
encoded once before the job starts, and only those that produce a single token qualify. Tasks count
these pre-tokens as one token and run the merges on the rest. No shuffle is required.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from spate.kernels.ragged import sizes_to_offsets
from spate.llm.documents import doc_id, text
from spate.llm.vocabulary import Vocabulary


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that, as pre-tokens, encode to exactly one token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = {
        token.removesuffix(suffix)
        for token in tokenizer.get_vocab(with_added_tokens=False)
    }
    return frozenset(
        string for string in strings if len(tokenizer.model.tokenize(string)) == 1
    )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 length ``n_bytes``, and ``n_tokens``, matching the tokenizer exactly.

    No special tokens are added, but a special token's string within a text counts as that token. Null
    and empty texts have zero bytes and tokens. Rows with null or duplicate ids are counted like any other.
    """
    vocabulary = Vocabulary(documents.sparkSession, tokenizer_path)
    single_tokens_bc = documents.sparkSession.sparkContext.broadcast(
        find_single_token_strings(vocabulary.tokenizer())
    )

    def count_chunk_tokens(chunks: list[str]) -> pa.Array:
        tokenizer = vocabulary.tokenizer()
        single_tokens = single_tokens_bc.value
        pre_tokenize = vocabulary.kept("splitter", vocabulary.splitter)
        tokenize = tokenizer.model.tokenize

        def count(chunk: str) -> int:
            if (pre_tokens := pre_tokenize(chunk)) is None:
                return len(tokenizer.encode(chunk, add_special_tokens=False))
            return sum(
                1 if pre_token in single_tokens else len(tokenize(pre_token))
                for pre_token in pre_tokens
            )

        return pa.array([count(chunk) for chunk in chunks], pa.int32())

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        token_offsets = (
            sizes_to_offsets(counts.to_numpy())[bounds]
            for counts, bounds in vocabulary.map_chunks(texts, count_chunk_tokens)
        )
        return pa.chunked_array(
            [offsets[1:] - offsets[:-1] for offsets in token_offsets], pa.int64()
        ).combine_chunks()

    return documents.select(
        doc_id(),
        octet_length(text()).cast("bigint").alias("n_bytes"),
        n_tokens(text()).alias("n_tokens"),
    )
