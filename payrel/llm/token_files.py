"""Read and write a corpus as compressed token ids, ordered by ``doc_id``.

The output is two Parquet tables. Each row of ``packs`` holds consecutive whole documents: their
``doc_ids``, their ``lengths`` in tokens and range-coded ``blocks`` of their concatenated token ids.
``index`` stores each pack's offset in the full token stream, and is written last.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64
from tokenizers import Tokenizer

from payrel.llm.batches import (
    buffers,
    encode_by_piece,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    word_end_mask,
    create_worker_cache,
)
from payrel.llm.range_coder import decode_blocks, encode_blocks
from payrel.llm.texts import text_or_empty
from payrel.llm.vocabulary import read_tokenizer
from payrel.operators.joins import broadcast_if_small, shortlist
from payrel.operators.ordering import ordered_groups

PACK_IDS = 6_000_000

_PIECES_PER_CALL = 100
# Rows are megabytes long, so the writer must check its buffer size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_pack: int = PACK_IDS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids to a new directory.

    Null and empty texts produce only ``end_id``. Null ids sort last, ties are broken by text hash,
    and duplicate rows are all written. Empty input produces files with no rows; other columns are
    ignored. A task holds about ``tokens_per_pack`` tokens at a time, or one longer document.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(_PieceTokenizer.describe(tokenizer_path))
    cache = create_worker_cache(spark)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _PieceTokenizer(spec.value)
        vocab_size = max(len(spec.value["token_bytes"]), end_id + 1)
        packs = _runs(
            _tokenize_batches(batches, tokenizer, cache.value, end_id), tokens_per_pack
        )
        for pack_id, pack in enumerate(packs, TaskContext.get().partitionId() << 32):
            yield _encode_pack(pack_id, *pack, vocab_size)

    sorted_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_df.mapInArrow(
        pack_partition,
        "pack long, n_ids long, vocabulary long, "
        "doc_ids array<long>, lengths array<long>, blocks array<binary>",
    ).write.options(**_WRITER_OPTIONS).parquet(f"{path}/packs")

    sizes_df = shortlist(spark.read.parquet(f"{path}/packs").select("pack", "n_ids"))
    index = ordered_groups(sizes_df, [], ["pack"]).with_sums_before(
        pack_start=col("n_ids")
    )
    index.rows.write.parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` and optionally ``ids`` for each document.

    ``start`` is the document's offset in the full token stream. The CRC-32 covers its token ids
    as little-endian 32-bit integers. Every block is decoded, and a corrupt block fails the job.
    """

    def unpack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (pack,) = batch.slice(row, 1).to_pylist()
                yield _decode_pack(pack, with_ids)

    schema = "pack long, doc_id long, start long, n_tokens long, ids_crc32 long"
    documents_df = spark.read.parquet(f"{path}/packs").mapInArrow(
        unpack_partition, f"{schema}, ids array<int>" if with_ids else schema
    )
    index_df = spark.read.parquet(f"{path}/index").select("pack", "pack_start")
    joined_df = documents_df.join(broadcast_if_small(index_df), "pack", "left")
    return joined_df.withColumn("start", expr("pack_start + start")).drop(
        "pack", "pack_start"
    )


class _PieceTokenizer:
    """Tokenizer wrapper that encodes many text pieces per call where the tokens are unaffected."""

    def __init__(self, spec: dict):
        self._library = Tokenizer.from_str(spec["json"])
        self._token_bytes = spec["token_bytes"]
        self._library.no_truncation()
        self._library.no_padding()
        self._keeps_bytes = spec["keeps_bytes"]

    @staticmethod
    def describe(path: str) -> dict:
        tokenizer_json = read_tokenizer(path)
        spec = json.loads(tokenizer_json)
        sizes = {
            token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in spec["added_tokens"]
        }
        return {
            "json": tokenizer_json,
            "token_bytes": np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
            ),
            "keeps_bytes": not spec["normalizer"]
            and spec["pre_tokenizer"]["type"] == "ByteLevel",
        }

    def ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids, using token byte lengths to split concatenated pieces."""
        data, offsets = buffers(pieces)
        is_boundary = np.ones(len(offsets), bool)
        if self._keeps_bytes:
            is_boundary[1:-1] = ~word_end_mask(data)[offsets[1:-1]]
            is_boundary[::_PIECES_PER_CALL] = True
        texts = [
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[is_boundary])
        ]
        encode = self._library.encode_batch_fast
        encoded = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        encoded = pa.array(encoded, pa.list_(pa.int32()))
        if not self._keeps_bytes:
            return encoded
        token_offsets = lengths_to_offsets(self._token_bytes[encoded.values])
        return to_list_array(np.searchsorted(token_offsets, offsets), encoded.values)


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: _PieceTokenizer,
    cache: dict,
    end_id: int,
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id`` values, token counts and token ids for each slice of documents."""
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            encoded = encode_by_piece(batch["text"][rows], cache, tokenizer.ids)
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            yield batch["doc_id"][rows].to_pylist(), np.diff(offsets) + 1, token_ids


def _runs(
    chunks: Iterable[tuple], tokens_per_pack: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Concatenate chunks until they reach ``tokens_per_pack``, so that most blocks are full."""
    chunks = iter(chunks)
    while True:
        doc_ids = []
        lengths = []
        token_buffer = bytearray()
        for chunk_doc_ids, chunk_lengths, chunk_token_ids in chunks:
            doc_ids += chunk_doc_ids
            lengths += chunk_lengths.tolist()
            token_buffer += chunk_token_ids.data
            if len(token_buffer) >= 4 * tokens_per_pack:
                break
        if not doc_ids:
            return
        yield doc_ids, lengths, np.frombuffer(token_buffer, np.int32)


def _encode_pack(
    pack_id: int, doc_ids: list, lengths: list, token_ids: np.ndarray, vocab_size: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "pack": [pack_id],
            "n_ids": [len(token_ids)],
            "vocabulary": [vocab_size],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [lengths],
            "blocks": [encode_blocks(token_ids, vocab_size)],
        }
    )


def _decode_pack(pack: dict, with_ids: bool) -> pa.RecordBatch:
    token_ids = decode_blocks(pack["blocks"], pack["vocabulary"])
    offsets = lengths_to_offsets(pack["lengths"])
    if len(token_ids) != offsets[-1]:
        raise ValueError(
            f"pack {pack['pack']} is damaged: it lacks blocks or has too many"
        )
    columns = {
        "pack": np.full(len(pack["lengths"]), pack["pack"]),
        "doc_id": pa.array(pack["doc_ids"], pa.int64()),
        "start": offsets[:-1],
        "n_tokens": pack["lengths"],
        "ids_crc32": [
            zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
        ],
    }
    return pa.record_batch(
        columns | ({"ids": to_list_array(offsets, token_ids)} if with_ids else {})
    )
