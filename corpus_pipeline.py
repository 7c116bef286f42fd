"""Five-stage pipeline that turns a table of documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. The first
four only filter rows, preserving all input columns and values. Every stage handles null and
duplicate ids; null, empty and very long texts; and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmill.llm import jobs
from rentmill.llm.decontamination import Decontaminator
from rentmill.llm.exact_dedup import DigestIndex
from rentmill.llm.jaccard import JaccardJoin
from rentmill.llm.language import LanguageProfiles
from rentmill.llm.packing import pack_documents, explode_pieces
from rentmill.sources.inputs import repartition_small_scan
from rentmill.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language profile learned from ``lang``.

    Documents with a null ``lang`` are still classified. If ``lang`` is null in every row, the
    result is empty.
    """
    jobs.use_small_batches(spark)
    docs = repartition_small_scan(docs)
    return LanguageProfiles.learn(docs).keep_recognised(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest doc_id."""
    return DigestIndex(spark).keep_new(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest doc_id in each connected component.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 80%.
    """
    jobs.use_small_batches(spark)
    return JaccardJoin(width=5, percent=80).keep_one_per_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return Decontaminator().keep_clean(docs, jobs.read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the pieces with their ids."""
    jobs.use_small_batches(spark)
    return explode_pieces(pack_documents(docs, jobs.load_packing_encoder()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
