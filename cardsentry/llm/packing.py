"""Pack documents into training sequences by concatenating their tokens and splitting at fixed intervals.

The first pass tokenises each partition into a separate token stream and materializes it in chunks. Prefix sums of
the partition token counts give each stream its global offset. The second pass splits the chunks at multiples of the
sequence length. Only sequences that span a chunk boundary are shuffled, about one in sixteen.
"""

from collections.abc import Iterator
from itertools import accumulate
from sys import getsizeof

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType

from cardsentry.llm.rows import struct_of
from cardsentry.llm.spans import bind
from cardsentry.llm.tokens import ID_TYPE, Encoder, pack_ids
from cardsentry.llm.workers import map_partitions, utf8_text
from cardsentry.schemas import INT, LONG, build_schema
from cardsentry.sources.scratch import materialize
from cardsentry.sources.small import collect_bounded, create_local_df

SEQUENCE_LENGTH = 4096
SEQUENCES_PER_CHUNK = 16
# One offset per input partition is collected to the driver. At 128 MB per partition, this limit allows 500 TB.
MAX_PARTITIONS = 4_000_000

_TEXT_BATCH_BYTES = 4 << 20
# ``start`` and ``end`` are token offsets within the chunk's partition.
_CHUNK_SCHEMA = build_schema(
    partition=INT,
    start=LONG,
    end=LONG,
    ids=BinaryType(),
    documents=ArrayType(build_schema(doc_id=LONG, start=LONG, end=LONG)),
)


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    eos_id: int,
    length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Pack the tokens of all documents into sequences in read order, appending ``eos_id`` to each document.

    Returns one row per sequence: a zero-based ``sequence_id``, ``n_tokens``, the packed ``input_ids``, and
    ``boundaries``. Each boundary describes one piece of a document: its ``doc_id``, its ``start`` within the
    document's ``doc_tokens`` tokens, its ``length`` and its ``offset`` in the sequence. Only the last sequence can
    be incomplete. It is padded to ``length``, unless its token count is a power of two.

    Every row is packed, including those with null or duplicate ids. An empty or null text produces only the EOS token.
    Other columns are ignored.
    """
    chunks = materialize(_tokenise(docs, encoder, eos_id, length * SEQUENCES_PER_CHUNK))
    chunks_with_offsets = chunks.join(
        broadcast(_partition_offsets(chunks)), "partition"
    )
    segments = chunks_with_offsets.select(
        inline(
            bind(
                struct("ids", "documents"),
                lambda chunk: _split_into_segments(chunk, length),
            )
        )
    )
    is_complete = col("n_tokens") == length
    return (
        segments.where(is_complete)
        .drop("offset")
        .unionByName(_concat_segments(segments.where(~is_complete), length, pad_id))
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per boundary record, with its ``sequence_id`` and packed token ``ids``."""
    exploded = sequences.select("sequence_id", "input_ids", inline("boundaries"))
    return exploded.withColumn(
        "ids", _slice_token_ids(col("input_ids"), col("offset"), col("length"))
    ).drop("input_ids")


def _tokenise(
    docs: DataFrame, encoder: Encoder, eos_id: int, chunk_tokens: int
) -> DataFrame:
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = pack_ids([eos_id])
    bytes_per_token = ID_TYPE.itemsize

    def encode_rows(rows: Iterator[tuple]) -> Iterator[tuple[int | None, bytes]]:
        for batch in _batch_by_size(rows):
            doc_ids, texts = zip(*batch)
            yield from zip(doc_ids, encoder_bc.value.encode(texts))

    def generate_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        partition = TaskContext.get().partitionId()
        start = 0
        end = 0
        buffer, documents = bytearray(), []
        for doc_id, ids in encode_rows(rows):
            buffer += ids + eos_bytes
            documents.append(
                (doc_id, end, end := start + len(buffer) // bytes_per_token)
            )
            while end - start >= chunk_tokens:
                yield partition, start, start + chunk_tokens, bytes(
                    buffer[: chunk_tokens * bytes_per_token]
                ), documents
                del buffer[: chunk_tokens * bytes_per_token]
                start += chunk_tokens
                documents = documents[-1:] if buffer else []
        if buffer:
            yield partition, start, end, bytes(buffer), documents
        # Python workers are reused, and Arrow's memory pool would otherwise retain the memory freed after encoding.
        pa.default_memory_pool().release_unused()

    return map_partitions(
        docs.select(col("doc_id").cast("long"), utf8_text()),
        generate_chunks,
        _CHUNK_SCHEMA,
        batch_rows=8,
    )


def _batch_by_size(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Group (id, text) rows into batches of roughly equal memory size, regardless of text length."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += getsizeof(row[1])
        if batch_bytes >= _TEXT_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _partition_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each partition's ``base`` offset: the total token count of all preceding partitions."""
    totals = sorted(
        collect_bounded(
            chunks.groupBy("partition").agg(F.max("end")), MAX_PARTITIONS, "partitions"
        )
    )
    prefix_sums = accumulate((total for _, total in totals), initial=0)
    offsets = zip((partition for partition, _ in totals), prefix_sums)
    return create_local_df(
        chunks.sparkSession, offsets, build_schema(partition=INT, base=LONG)
    )


def _split_into_segments(chunk: Column, length: int) -> Column:
    """Split a chunk into one segment per sequence it overlaps, with boundary records for the pieces starting in each."""
    base = col("base")
    start = col("start")
    end = col("end")

    def build_segment(sequence_id: Column) -> Column:
        sequence_start = sequence_id * length - base
        segment_start = greatest(sequence_start, start)
        segment_end = least(sequence_start + length, end)

        def build_boundary(document: Column) -> Column:
            piece_start = greatest(sequence_start, document["start"])
            return struct_of(
                doc_id=document["doc_id"],
                start=piece_start - document["start"],
                length=least(sequence_start + length, document["end"]) - piece_start,
                doc_tokens=document["end"] - document["start"],
                offset=piece_start - sequence_start,
            )

        def starts_in_segment(document: Column) -> Column:
            return greatest(sequence_start, document["start"]).between(
                segment_start, segment_end - 1
            ) & (document["end"] > segment_start)

        return struct_of(
            sequence_id=sequence_id,
            offset=segment_start - sequence_start,
            n_tokens=segment_end - segment_start,
            input_ids=_slice_token_ids(
                chunk["ids"], segment_start - start, segment_end - segment_start
            ),
            boundaries=transform(
                F.filter(chunk["documents"], starts_in_segment), build_boundary
            ),
        )

    return transform(
        expr(f"sequence((base + start) DIV {length}, (base + `end` - 1) DIV {length})"),
        build_segment,
    )


def _concat_segments(segments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate each sequence's segments in offset order. Each group has at most ``length`` tokens."""
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "input_ids", "boundaries"))).alias(
            "shares"
        ),
    )
    ids = aggregate("shares.input_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, length * ID_TYPE.itemsize, lit(pack_ids([pad_id])))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("input_ids"),
        flatten("shares.boundaries").alias("boundaries"),
    )


def _slice_token_ids(ids: Column, start: Column, n_tokens: Column) -> Column:
    return substring(
        ids,
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (n_tokens * ID_TYPE.itemsize).cast("int"),
    )
