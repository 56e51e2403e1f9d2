"""Format conversations for training with a compiled chat template, and audit the output."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from cardsentry.errors import ReconciliationError
from cardsentry.llm import chatml
from cardsentry.llm.rows import text_or_empty
from cardsentry.llm.template_compiler import Template
from cardsentry.llm.workers import map_batches, map_partitions
from cardsentry.operators.ordered import Ordered
from cardsentry.schemas import LONG, TEXT, build_schema

TURNS_PER_PART = 1_000

_RENDERED_SCHEMA = build_schema(
    text=TEXT, loss_spans=ArrayType(build_schema(start=LONG, end=LONG))
)
_AUDIT_SCHEMA = build_schema(
    conv_id=LONG,
    n_turns=LONG,
    turns_sha256=TEXT,
    loss_chars=LONG,
    loss_sha256=TEXT,
    formatted_chars=LONG,
)


def format_conversations(
    turns: DataFrame, template: Template, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. The template receives ``role`` and ``content``.

    Returns ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``, the code point ranges that the template
    marks as generated. A conversation of up to ``turns_per_part`` turns produces one row. Longer ones are numbered
    and rendered in parallel; concatenate their rows by the zero-based ``part`` to get the full text.

    Null roles and text become empty strings, null turns sort last, and null IDs form one conversation. Rows with
    duplicate turn numbers are all kept, ordered by role and then by the MD5 of the text. Other columns are ignored.
    """
    role = coalesce("role", lit("")).alias("role")
    messages = turns.select("conv_id", "turn", role, text_or_empty().alias("content"))
    ordered = Ordered.by(
        messages, ["conv_id"], [isnull("turn"), "turn", "role", md5("content")]
    )
    parts = (
        ordered.numbered("position")
        .group_totals(n_turns=count("*"))
        .rows.groupBy(
            "conv_id",
            expr(f"(position - 1) DIV {turns_per_part}").alias("part"),
            "n_turns",
        )
        .agg(
            sort_array(collect_list(struct("position", "role", "content"))).alias(
                "messages"
            )
        )
    )

    def render_batch(batch: pa.Array) -> Iterator[tuple]:
        for row in batch.to_pylist():
            result = template.render(
                row["messages"], row["part"] * turns_per_part, row["n_turns"]
            )
            yield result.text, result.generated

    rendered = map_batches(
        render_batch, _RENDERED_SCHEMA, struct("messages", "part", "n_turns")
    )
    n_parts = expr(f"(n_turns - 1) DIV {turns_per_part} + 1 AS n_parts")
    return parts.withColumn("rendered", rendered).select(
        "conv_id", "part", n_parts, "rendered.*"
    )


def audit_chatml(formatted: DataFrame) -> DataFrame:
    """Parse ChatML conversations and compute counts and checksums for reconciliation against the source.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` over every role and text, each followed by a newline;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask; and ``formatted_chars``.
    SHA-256 is sequential, so a single task streams through each conversation's parts, one batch at a time.
    """

    def audit_partition(parts: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(parts, itemgetter(0)):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for _, is_next, text, spans in conv_parts:
                if not is_next:
                    raise ReconciliationError(
                        f"a part of conversation {conv_id} is missing or repeated"
                    )
                for role, content in chatml.parse_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                loss_text = "".join(
                    chatml.unescape(text[span["start"] : span["end"]]) for span in spans
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    def audit(parts: DataFrame, expected_part: Column) -> DataFrame:
        is_next = (col("part") == expected_part).alias("is_next")
        return map_partitions(
            parts.select("conv_id", is_next, "text", "loss_spans"),
            audit_partition,
            _AUDIT_SCHEMA,
        )

    # The window also co-locates and sorts each conversation's parts. Single-part conversations need no shuffle.
    part_index = row_number().over(Window.partitionBy("conv_id").orderBy("part")) - 1
    return audit(formatted.where("n_parts = 1"), lit(0)).union(
        audit(formatted.where("n_parts > 1"), part_index)
    )
