"""Compute counts and digests from formatted chats, for reconciliation with the source data."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from payrel.llm.chat import extract_loss_text
from payrel.llm.chat_template import INSTRUCT, ChatTemplate

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_messages")
_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "learned"}


def digest_chats(chats: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Summarise ``format_chats`` output as one row per conversation, using only its text and spans.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns``.
    ``loss_sha256`` hashes the output of ``extract_loss_text``, whose length is ``loss_chars``.
    ``formatted_chars`` and ``n_messages`` are summed over all parts. Empty input returns no rows;
    other columns are ignored.

    Partial SHA-256 digests cannot be combined, so the parts of a split conversation stream through
    a single task in order. The task holds one batch in memory at a time.
    """
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    text = col("text")
    loss_text = extract_loss_text(text, col("loss_spans"), template)
    parts_df = chats.withColumns(
        {"turns": template.turns(text), "learned": loss_text}
    ).select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        length("learned").cast("long").alias("loss_chars"),
        "learned",
        length(text).cast("long").alias("formatted_chars"),
        col("n_messages").cast("long"),
    )
    digests = {
        column: sha2(column, 256).alias(name)
        for name, column in _DIGEST_COLUMNS.items()
    }
    unsplit_df = parts_df.where("is_whole").drop("part", "is_whole")
    unsplit_df = unsplit_df.select(
        [digests.get(column, column) for column in unsplit_df.columns]
    )
    if chats.where("NOT is_whole").isEmpty():
        return unsplit_df

    schema = to_arrow_schema(unsplit_df.schema)
    split_df = (
        parts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return unsplit_df.union(
        split_df.mapInArrow(
            lambda batches: _aggregate_parts(batches, schema), unsplit_df.schema
        )
    )


def _aggregate_parts(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts = dict.fromkeys(_COUNT_COLUMNS, 0)
        hashers = {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, column in _DIGEST_COLUMNS.items():
                hashers[name].update(part[column].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | counts | digests], schema
        )
