"""Byte-level BPE encoding of documents in overlapping chunks, and decoding back to bytes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.sql import aggregate, derive, let, project
from airtally.llm import spans
from airtally.llm.kernels import limit_arrow_batch_size, with_kernel_columns
from airtally.llm.pretokens import (
    Pretokens,
    find_chunk_boundaries,
    merge_chunk_boundaries,
)
from airtally.llm.vocabulary import Vocabulary

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenise each document, returning ``doc_id``, ``text_sha256``, ``token_ids`` and ``n_tokens``.

    Texts longer than ``chunk_chars`` are split into overlapping chunks, pre-tokenised in parallel,
    merged where their boundaries agree, and then encoded. Token ids never depend on the chunking, and
    no special tokens are added. Texts that fit in one chunk are encoded without a shuffle.
    ``round_trip`` adds ``decoded``, as ``decode`` would, within the same Python worker.

    Null text is treated as empty and has no tokens. Document ids may be null or duplicated, and
    duplicate rows are preserved. Other columns are ignored. Empty input produces an empty result.
    """
    schema = "token_ids ARRAY<INT>" + (", decoded BINARY" if round_trip else "")

    def encode_pretokens(pretokens: Pretokens) -> pa.RecordBatch:
        columns = {"token_ids": pretokens.encode(vocabulary)}
        if round_trip:
            columns["decoded"] = vocabulary.decode(columns["token_ids"])
        return pa.record_batch(columns)

    def encode_texts(texts: list[bytes]) -> pa.StructArray:
        return encode_pretokens(Pretokens.of(texts)).to_struct_array()

    def merge_and_encode_chunks(chunks: pa.Table) -> pa.Table:
        encoded = encode_pretokens(_merge_chunk_pretokens(chunks, chunk_chars))
        metadata = chunks.select(["doc_id", "text_sha256", "copies"]).slice(0, 1)
        return pa.table(
            metadata.columns + encoded.columns,
            metadata.column_names + encoded.column_names,
        )

    texts_df = project(documents_df, "doc_id", text="coalesce(string(text), '')")
    texts_df = derive(texts_df, text_sha256="sha2(text, 256)")
    is_long = f"octet_length(text) > {chunk_chars} AND length(text) > {chunk_chars}"
    short_df = with_kernel_columns(
        texts_df.filter(f"NOT ({is_long})"), encode_texts, schema
    ).drop("text")

    id_type = texts_df.schema[0].dataType.simpleString()
    long_df = (
        _pretokenise_chunks(texts_df.filter(is_long), chunk_chars, overlap_chars)
        .groupBy("doc_id", "text_sha256")
        .applyInArrow(
            merge_and_encode_chunks,
            f"doc_id {id_type}, text_sha256 STRING, copies BIGINT, {schema}",
        )
    )
    long_df = derive(long_df, copies="explode(sequence(1, copies))").drop("copies")
    return derive(short_df.unionByName(long_df), n_tokens="bigint(size(token_ids))")


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The output is binary because a slice of token ids may end mid-character. An empty array decodes
    to empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """

    @F.arrow_udf("BINARY")
    def decode_token_ids(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    return limit_arrow_batch_size(encoded_df).withColumn(
        "decoded", decode_token_ids("token_ids")
    )


def _pretokenise_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Chunk each text and add pre-token ``boundaries``. Rows are deduplicated and counted in ``copies``."""
    overlap_expr = f"coalesce(substring(get(cores, i + 1), 1, {overlap_chars}), '')"
    chunks_expr = let(
        "cores",
        spans.split_into_chunks("text", chunk_chars),
        f"transform(cores, (core, i) -> concat(core, {overlap_expr}))",
    )
    chunks_df = texts_df.selectExpr(
        "doc_id", "text_sha256", f"posexplode({chunks_expr}) AS (number, chunk)"
    )
    distinct_chunks_df = aggregate(
        chunks_df, "doc_id", "text_sha256", "number", "chunk", copies="count(*)"
    )

    def find_boundaries(batch: list[bytes]) -> list[tuple]:
        return [
            (find_chunk_boundaries(chunk.decode()).astype(np.int32),) for chunk in batch
        ]

    return with_kernel_columns(
        distinct_chunks_df, find_boundaries, "boundaries ARRAY<INT>", column="chunk"
    )


def _merge_chunk_pretokens(chunks: pa.Table, chunk_chars: int) -> Pretokens:
    chunks = chunks.sort_by("number")
    text = "".join(chunk.as_py()[:chunk_chars] for chunk in chunks["chunk"])
    boundaries = (
        offsets.values.to_numpy() + i * chunk_chars
        for i, offsets in enumerate(chunks["boundaries"])
    )
    return Pretokens([text], [merge_chunk_boundaries(text, boundaries)])
