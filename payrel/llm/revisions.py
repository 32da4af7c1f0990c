"""Compare each document with its revision and with the next document by MinHash fingerprint."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    lead,
    length,
    lit,
    sha2,
    struct,
    when,
)

from payrel.llm.minhash import MinHashConfig, as_hex, with_fingerprint
from payrel.llm.texts import document_key, text_or_empty
from payrel.operators.joins import SaltedJoin, shortlist
from payrel.operators.ordering import with_row_index

PAGE_DOCUMENTS = 64


def pair_with_next(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, fingerprint`` and the text and fingerprint of the ``next`` document.

    Documents are ordered by id, wrapping around from last to first. Null ids sort first, ties are
    broken by a hash of the text, and duplicate rows are adjacent. Null text is treated as empty,
    and long text is not split. Empty input returns no rows, and other columns are ignored.

    Documents are indexed and partitioned into small pages. The first document of each page is also
    copied to the previous page as an overlap row, so that no window spans more than one page.
    """
    fingerprinted = with_fingerprint(
        docs.select("doc_id", text_or_empty().alias("text"))
    )
    keyed = fingerprinted.withColumn("document", document_key())
    keys = shortlist(keyed.select("document").distinct())
    indexed_keys = shortlist(with_row_index(keys, ["document"], "number"))
    row_index = col("number")
    overlap_index = when(row_index == 0, lit(keys.count())).otherwise(row_index)

    def assign_page(position: Column, is_overlap: bool) -> Column:
        page = floor((position - int(is_overlap)) / PAGE_DOCUMENTS)
        return struct(
            page.alias("page"), position.alias("place"), lit(is_overlap).alias("guest")
        )

    candidate_pages = array(
        assign_page(row_index, is_overlap=False),
        assign_page(overlap_index, is_overlap=True),
    )
    assigned_pages = F.slice(
        candidate_pages, 1, when(row_index % PAGE_DOCUMENTS == 0, 2).otherwise(1)
    )
    indexed = SaltedJoin(keyed, ["document"]).attach(indexed_keys)
    paged = indexed.select(*fingerprinted.columns, inline(assigned_pages))
    next_doc = lead(struct("text", "fingerprint"))
    paired = paged.withColumn(
        "next", next_doc.over(Window.partitionBy("page").orderBy("place"))
    )
    return paired.where("NOT guest").select(*fingerprinted.columns, "next")


def compare_revisions(paired: DataFrame) -> DataFrame:
    """Compute each document's similarity to its edited text and to the next document.

    Expects the output of ``pair_with_next`` with an added ``edited`` column. ``near_next`` is a
    baseline showing what ``near_edited`` would be for an unrelated text.
    """
    config = MinHashConfig()
    fingerprint = col("fingerprint")
    return with_fingerprint(paired, "edited", "edited_fingerprint").select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        as_hex(fingerprint).alias("fingerprint"),
        as_hex(col("edited_fingerprint")).alias("edited_fingerprint"),
        config.likeness(fingerprint, col("edited_fingerprint")).alias("near_edited"),
        config.likeness(fingerprint, col("next.fingerprint")).alias("near_next"),
    )
