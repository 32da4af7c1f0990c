"""Extract the main text of web pages by removing blocks that repeat across a host's pages.

Each host is hash-partitioned into shards of a few megabytes, and each shard builds a suffix array
of its pages; see ``repeats``. Token run counts are then summed across the host's shards, in packed
arrays partitioned by digest, and each shard receives totals only for runs it shares with another.
Counts are therefore host-wide regardless of sharding. Counting and boilerplate removal reuse a
single shuffle of the parsed pages.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from payrel.llm.article import PageStats
from payrel.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    to_python_strings,
    segment_sums,
)
from payrel.llm.html_blocks import Element, split_blocks
from payrel.llm.repeats import RunCounts
from payrel.llm.texts import text_or_empty
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.workspace import shuffle_parallelism

SHARD_BYTES = 4 * 2**20

_HOST_PATTERN = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
_SHARD_KEYS = ["host", "shard"]
_SHARDS_PER_TASK = 2
_COUNTS_SCHEMA = "host string, shard long, runs array<long>, pages array<long>"


def extract_main_text(pages: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``page_id, url, text, repeated_blocks, marked_blocks`` for each row of ``pages``.

    ``text`` has one line per retained block; see ``article``. ``repeated_blocks`` counts dropped
    blocks that also occur on other pages, and ``marked_blocks`` those dropped on markup alone.

    Duplicate pages and rows keep their text. Null or empty HTML gives an empty text. A page whose
    URL is null or has no host is classified by markup alone. Pages are never split, so a task holds
    even a very long page in memory. Empty input gives empty output, and other columns are ignored.
    """
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias("host")
    html = text_or_empty("html").alias("html")
    html_df = pages.select(col("page_id").cast("long"), "url", html, host)
    size_in_shards = (F.sum(octet_length("html") + 1) / shard_bytes).alias("load")
    hosts_df = shortlist(
        html_df.groupBy("host").agg(count("*").alias("host_pages"), size_in_shards)
    )
    min_partitions = (
        hosts_df.agg(zeroifnull(F.sum("load"))).first()[0] / _SHARDS_PER_TASK
    )
    n_partitions = max(
        shuffle_parallelism(pages.sparkSession), math.ceil(min_partitions)
    )

    large_hosts_df = shortlist(
        hosts_df.where("load > 1").selectExpr("host", "host_pages", "ceil(load) shards")
    )
    shard = pmod(xxhash64("page_id", "url", "html"), nvl("shards", lit(1)))
    sharded_df = (
        SaltedJoin(html_df, ["host"]).attach(large_hosts_df).withColumn("shard", shard)
    )
    parsed_schema = (
        sharded_df.drop("html").schema.add("blocks", "binary").add("elements", "binary")
    )
    parsed_df = sharded_df.mapInArrow(_parse_html_batches, parsed_schema).repartition(
        n_partitions, *_SHARD_KEYS
    )

    counts_df = parsed_df.groupBy(*_SHARD_KEYS).applyInArrow(
        _counts_by_range, f"{_COUNTS_SCHEMA}, range long"
    )
    grouped_counts = counts_df.repartition(n_partitions, "host", "range").groupBy(
        "host", "range"
    )
    totals_df = grouped_counts.applyInArrow(
        _sum_shared_counts, _COUNTS_SCHEMA
    ).repartition(n_partitions, *_SHARD_KEYS)
    cogrouped = parsed_df.groupBy(*_SHARD_KEYS).cogroup(totals_df.groupBy(*_SHARD_KEYS))
    return cogrouped.applyInArrow(
        _strip_boilerplate,
        "page_id long, url string, text string, repeated_blocks long, marked_blocks long",
    )


def _parse_html_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each page's HTML with its elements and blocks, compressing blocks for the shuffle."""
    for batch in batches:
        for row_slice in iter_slices(batch["html"]):
            blocks, elements = zip(
                *map(split_blocks, to_python_strings(batch["html"][row_slice])),
                strict=True,
            )
            compressed_blocks = [
                zlib.compress("\n".join(page).encode(), 1) for page in blocks
            ]
            packed_elements = [
                np.fromiter(chain(*page), np.int32).tobytes() for page in elements
            ]
            parsed = (
                batch[row_slice]
                .drop_columns("html")
                .append_column("blocks", pa.array(compressed_blocks))
            )
            yield parsed.append_column("elements", pa.array(packed_elements))


def _decompress_blocks(shard: pa.Table) -> list[list[str]]:
    return [
        zlib.decompress(page).decode().splitlines()
        for page in to_python_strings(shard["blocks"])
    ]


def _counts_by_range(shard: pa.Table) -> pa.Table:
    """Return a shard's run digests and page counts, packed into one row per hash bucket (``range``).

    The result is empty if the host is missing or has only one shard.
    """
    host = shard["host"][0].as_py()
    n_shards = shard["shards"][0].as_py()
    run_counts = RunCounts(_decompress_blocks(shard) if host and n_shards else [])
    range_ids = run_counts.runs % (n_shards or 1)
    order = np.argsort(range_ids)
    distinct_ranges, sizes = np.unique(range_ids, return_counts=True)
    packs = shard.select(_SHARD_KEYS).take(np.zeros(len(distinct_ranges), np.int64))
    for name, values in (("runs", run_counts.runs), ("pages", run_counts.pages)):
        packs = packs.append_column(
            name, to_list_array(lengths_to_offsets(sizes), values[order])
        )
    return packs.append_column("range", pa.array(distinct_ranges))


def _sum_shared_counts(packs: pa.Table) -> pa.Table:
    """Return, for each shard, the host-wide page counts of the runs it shares with other shards."""
    runs, pages = (packs[name].combine_chunks() for name in ("runs", "pages"))
    run_indices = runs.flatten().dictionary_encode().indices.to_numpy()
    local_counts = pages.flatten().to_numpy()
    totals = np.bincount(run_indices, local_counts).astype(np.int64)[run_indices]
    is_shared = totals > local_counts
    sizes = segment_sums(is_shared, lengths_to_offsets(runs.value_lengths()), np.int64)
    result = packs.select(_SHARD_KEYS)
    for name, values in (("runs", runs.flatten().to_numpy()), ("pages", totals)):
        result = result.append_column(
            name, to_list_array(lengths_to_offsets(sizes), values[is_shared])
        )
    return result.filter(sizes > 0)


def _strip_boilerplate(shard: pa.Table, packs: pa.Table) -> pa.Table:
    blocks_by_page = _decompress_blocks(shard)
    run_counts = RunCounts(blocks_by_page)
    run_page_counts = (
        run_counts.pages if shard["host"][0].as_py() else np.ones_like(run_counts.pages)
    )
    runs, totals = (
        packs[name].combine_chunks().flatten() for name in ("runs", "pages")
    )
    run_page_counts[pc.index_in(runs, pa.array(run_counts.runs)).to_numpy()] = totals
    word_counts = run_counts.block_words.tolist()
    page_counts = run_counts.block_pages(run_page_counts).tolist()

    host_pages = shard["host_pages"][0].as_py() or len(shard)
    offsets = lengths_to_offsets([len(blocks) for blocks in blocks_by_page])
    texts = []
    is_dropped = np.ones(len(word_counts), bool)
    for blocks, packed_elements, start in zip(
        blocks_by_page, to_python_strings(shard["elements"]), offsets.tolist()
    ):
        page_slice = slice(start, start + len(blocks))
        elements = [
            Element(*fields)
            for fields in batched(np.frombuffer(packed_elements, np.int32).tolist(), 3)
        ]
        article_blocks = PageStats(
            word_counts[page_slice], page_counts[page_slice], elements, host_pages
        ).article()
        texts.append("\n".join(blocks[block] for block in article_blocks))
        is_dropped[page_slice][article_blocks] = False
    is_repeated = np.array(page_counts) > 1
    return (
        shard.select(["page_id", "url"])
        .append_column("text", pa.array(texts, pa.string()))
        .append_column(
            "repeated_blocks",
            [segment_sums(is_dropped & is_repeated, offsets, np.int64)],
        )
        .append_column(
            "marked_blocks",
            [segment_sums(is_dropped & ~is_repeated, offsets, np.int64)],
        )
    )
