"""Pipeline that turns raw documents into the token ids of a training mix.

The stages filter toxic documents, remove near-duplicates, mix sources according to a curriculum,
and tokenize the result. Each stage's output is written to Parquet before the next one reads it.

In every stage, a text is a single value regardless of length, ids may be null or duplicated, and
empty input produces empty output. Extra columns of any name pass through all stages except the
last, which drops them.

If the session has no Arrow batch byte limit, it is set to ``ARROW_MAX_BATCH_BYTES``.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, size, struct, zeroifnull

from payrel.llm import bpe, curriculum, simhash, toxicity
from payrel.llm.queries import WORD_TOKENIZER, toxicity_model
from payrel.llm.vocabulary import resolve_tokenizer_path
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.operators.ordering import ordered_groups
from payrel.workspace import stage_to_parquet

ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_MAX_BATCH_BYTES = 3 * 2**20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows get the same prediction.
    """
    _limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document of each near-duplicate cluster.

    Null and blank texts form one cluster. Only one row is kept even if rows in a cluster are
    identical or share an id.
    """
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each as many times as the curriculum samples it.

    Null is treated as a separate source. Texts without words are never sampled, and duplicate rows
    count separately.
    """
    return curriculum.build_training_order(
        docs, curriculum.assign_round_robin_schedules(docs)
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids, token count, decoded text and ``position``.

    Spark does not guarantee file read order, so sort by ``position`` to recover the training order.
    Positions are unique, even for duplicate rows. A null or empty text has no token ids.
    """
    _limit_arrow_batch_size(spark)
    keyed_df = _with_storage_position(docs).select(
        struct("doc_id", "position").alias("doc_id"), "text"
    )
    encoded_df = bpe.encode_documents(
        keyed_df, resolve_tokenizer_path(WORD_TOKENIZER), decode="text"
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id.doc_id", "ids", "decoded", n_tokens, "doc_id.position"
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a byte limit on Arrow batches unless the session already has one.

    Each task holds several copies of its batch off-heap, where Spark cannot spill them. The setting
    must remain after the call, since Spark only reads it when a stage's output is written.
    """
    if spark.conf.get(ARROW_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_MAX_BATCH_BYTES_KEY, ARROW_MAX_BATCH_BYTES)


def _with_storage_position(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, position``, numbering rows from 0 across files in write order.

    Input that is not read directly from Parquet files is staged to Parquet first.
    """
    texts_df = docs.select("doc_id", "text")
    try:
        indexed_df = _with_file_metadata(texts_df)
    except AnalysisException:
        indexed_df = _with_file_metadata(stage_to_parquet(texts_df))
    # Task and file numbers in a file name can exceed their zero padding, so sort them numerically.
    task_id, file_number = (
        zeroifnull(regexp_extract("file", pattern, 1).try_cast("long"))
        for pattern in (r"/part-(\d+)[^/]*$", r"[-.]c(\d+)\.[^/]*$")
    )
    files_df = shortlist(
        indexed_df.groupBy("file")
        .count()
        .withColumns({"task": task_id, "serial": file_number})
    )
    ordered_files = ordered_groups(files_df, [], ["task", "serial", "file"])
    offsets_df = ordered_files.with_sums_before(start=col("count")).rows.select(
        "file", "start"
    )
    position = (col("start") + col("row")).alias("position")
    return (
        SaltedJoin(indexed_df, ["file"])
        .attach(shortlist(offsets_df))
        .select("doc_id", "text", position)
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.withColumns({"file": metadata["file_path"], "row": metadata["row_index"]})


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
