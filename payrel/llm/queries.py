"""Entry points for the corpus operators, each taking a Spark session and a folder of tables.

A ``*_SQL`` constant next to a query gives its equivalent in DuckDB SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from payrel.llm import (
    boilerplate,
    bpe,
    context_mixing,
    curriculum,
    divergence,
    importance,
    neighbours,
    sharding,
    simhash,
    token_files,
    toxicity,
    unigram,
)
from payrel.llm.texts import is_held_out, text_or_empty
from payrel.llm.vocabulary import resolve_tokenizer_path
from payrel.sources.parquet import table_path
from payrel.workspace import scratch_folder, stage_to_parquet

NUM_SHARDS = 8
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how much of each document the curriculum uses and when, ordered by first position."""
    docs = read(spark, folder)
    plan = curriculum.plan_curriculum(
        docs, curriculum.assign_round_robin_schedules(docs)
    )
    return plan.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one."""
    text = text_or_empty()
    digests = read(spark, folder).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(stage_to_parquet(digests), NUM_SHARDS).select(
        *digests.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def coded_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as range-coded token ids, then read back the document listing."""
    path = f"{scratch_folder(spark, 'tokens')}/corpus"
    token_files.write_token_files(
        read(spark, folder), path, resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, path, with_ids=False)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        read(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER), "library"
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document log probabilities under a context-mixing model and a unigram baseline."""
    docs = read(spark, folder).select(
        "doc_id", is_held_out(LANGUAGE_MODEL_FOLDS).alias("held_out"), "text"
    )
    is_train = ~col("held_out")
    return unigram.with_unigram_score(
        docs, is_train, model=context_mixing.train(docs.where(is_train))
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page and count the boilerplate blocks removed."""
    return boilerplate.extract_main_text(read(spark, folder, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "repeated_blocks",
        "marked_blocks",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of every twentieth vector."""
    vectors = read(spark, folder, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NUM_NEIGHBOURS)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read(spark, folder, "labels").where(~is_held_out(TOXICITY_FOLDS))
    return toxicity.train(toxicity.sample_labelled_docs(read(spark, folder), labels))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = toxicity_model(spark, folder).score(col("text"))
    return (
        read(spark, folder)
        .select(
            "doc_id",
            is_held_out(TOXICITY_FOLDS).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its most distinctive terms."""
    return divergence.audit_sources(read(spark, folder))


SOURCE_DIVERGENCE_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS (SELECT document, lang, source, unnest(terms) AS term FROM texts),
kept AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 3),
shares AS (
    SELECT lang, source, term, q, count(document) AS n,
           1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN kept USING (lang)
    LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b
      ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200"""


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's similarity to the benchmark texts and its rank in a 10% sample."""
    return importance.resample(read(spark, folder), read(spark, folder, "benchmark"))
