"""Format conversations for fine-tuning as templated text with a loss mask.

Turns are shuffled once and then streamed in order, so each task builds one record at a time. Very
long conversations are split into multiple records across tasks. Concatenating their texts in
``segment`` and ``part`` order reconstructs the full conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumbline.llm.chat_template import ChatTemplate, Turn
from plumbline.llm.kernels import (
    BATCH_BYTES,
    limit_arrow_batch_bytes,
    record_batch,
    iter_rows,
    sanitize_text,
)

CHAT_ML = ChatTemplate()

_RECORD_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_escaped": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 10_000
_MARKUP_CHARS = 32


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = 1024,
    max_chars: int = 4 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as parseable training records.

    Each record has ``conv_id``, ``text``, ``n_escaped`` (the number of escaped turns) and
    ``loss_spans`` (end-exclusive code point offsets of the text from ``trained_roles``). A new
    record starts every ``turns_per_segment`` turn numbers and after about ``max_chars`` characters;
    individual turns are never split. ``is_whole`` is true if the record holds a full conversation.

    A null role or text is treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort last, ties are broken by role and then text, and duplicate rows are retained.
    """
    limit_arrow_batch_bytes(turns.sparkSession)
    normalized_df = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / turns_per_segment).cast("long").alias("segment"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )

    # Prepend a sentinel row with a null role to each segment of a multi-segment conversation.
    n_segments = F.count("*").over(Window.partitionBy("conv_id"))
    segments_df = (
        normalized_df.select("conv_id", "segment")
        .distinct()
        .withColumn("n", n_segments)
    )
    sentinels_df = segments_df.where("n > 1").drop("n")
    sorted_df = (
        normalized_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id",
            "segment",
            F.isnotnull("role"),
            F.asc_nulls_last("turn"),
            "role",
            "text",
        )
    )
    render = partial(
        _render_batches,
        template=template,
        trained=set(trained_roles),
        max_chars=max_chars,
    )
    return sorted_df.mapInArrow(render, from_arrow_schema(_RECORD_SCHEMA))


def audit_conversations(
    records: DataFrame, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Parse formatted records and return checksums and counts for each conversation.

    ``turns_sha256`` hashes the newline-terminated role and text of all ``n_turns`` parsed turns.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans, and
    ``formatted_chars`` is the length of the rendered text. SHA-256 must be computed sequentially,
    so all records of a split conversation stream through one task. Only those records are shuffled.
    """
    limit_arrow_batch_bytes(records.sparkSession)
    split_df = records.where("NOT is_whole").repartition("conv_id")
    ordered_dfs = (
        records.where("is_whole"),
        split_df.sortWithinPartitions("conv_id", *record_sort_keys()),
    )
    whole_digests_df, split_digests_df = (
        df.select("conv_id", "text", "loss_spans").mapInArrow(
            partial(_digest_batches, template=template),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
        for df in ordered_dfs
    )
    return whole_digests_df.union(split_digests_df)


def record_sort_keys() -> list:
    """Return the sort keys that order the records within a conversation."""
    return [F.asc_nulls_last("segment"), F.asc("part")]


def _render_batches(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    trained: set[str],
    max_chars: int,
) -> Iterator[pa.RecordBatch]:
    records, n_chars = [], 0
    rows = iter_rows(batches, "conv_id", "segment", "role", "text")
    for key, segment in groupby(rows, itemgetter(0, 1)):
        for part, (turns, is_whole) in enumerate(
            _split_segment(map(itemgetter(2, 3), segment), max_chars)
        ):
            text, parsed, n_escaped = template.render(turns)
            loss_spans = [
                (start, end) for (role, _), start, end in parsed if role in trained
            ]
            records.append((*key, part, is_whole, text, loss_spans, n_escaped))
            n_chars += len(text)
            if n_chars >= BATCH_BYTES:
                yield record_batch(records, _RECORD_SCHEMA)
                records, n_chars = [], 0
    yield record_batch(records, _RECORD_SCHEMA)


def _split_segment(
    segment: Iterable[Turn], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Split a segment at turn boundaries, yielding ``(turns, is_whole)`` for each part."""
    turns, n_chars, is_whole = [], 0, True
    for role, text in segment:
        if role is None:
            is_whole = False
            continue
        if turns and n_chars + len(text) > max_chars:
            yield turns, False
            turns, n_chars, is_whole = [], 0, False
        turns.append((role, text))
        n_chars += len(role) + len(text) + _MARKUP_CHARS
    yield turns, is_whole


def _digest_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    conversations = groupby(
        iter_rows(batches, "conv_id", "text", "loss_spans"), itemgetter(0)
    )
    digests = (
        (conv_id, *_digest_conversation(records, template))
        for conv_id, records in conversations
    )
    while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield record_batch(rows, _DIGEST_SCHEMA)


def _digest_conversation(
    records: Iterable[tuple], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for conv_id, text, spans in records:
        if (parsed := template.parse(text)) is None:
            raise ValueError(
                f"Conversation {conv_id} was not formatted with this template."
            )
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_digest.update(
            "".join(f"{role}\n{content}\n" for (role, content), *_ in parsed).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(parsed)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
