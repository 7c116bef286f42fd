"""Jobs that run the operators with standard settings on the tables in a data directory.

The directory holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<name>.parquet``. Jobs
that write files take an output ``path``; without one, the files last only as long as the application.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.llm import warc
from rentmill.llm.content_archive import ContentArchive
from rentmill.llm.decontamination import Decontaminator
from rentmill.llm.exact_dedup import DigestIndex
from rentmill.llm.jaccard import JaccardJoin
from rentmill.llm.language import LanguageProfiles
from rentmill.llm.licenses import scan_licenses
from rentmill.llm.packing import pack_documents, explode_pieces
from rentmill.llm.quality import QualityModel, parse_url_levels
from rentmill.llm.sharding import ShardTable
from rentmill.llm.token_store import TokenStore
from rentmill.llm.tokenizer import TextEncoder, resolve_tokenizer_path
from rentmill.sources.inputs import repartition_small_scan
from rentmill.workspace import new_scratch_path

# By default a batch of texts is tens of megabytes, and an executor holds several copies of it.
_SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def use_small_batches(spark: SparkSession) -> None:
    """Set small Arrow and Parquet batch sizes, unless the session already configures them."""
    for key, value in _SMALL_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply :func:`use_small_batches` and read a table from the data directory."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_reference_sql(job_name: str) -> str:
    """Load a job's naive DuckDB SQL reference implementation, used by the tests."""
    return (resources.files(__package__) / f"sql/{job_name}.sql").read_text(
        encoding="utf-8"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% evaluation split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def load_packing_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Return the encoder (tokenizer and end token id) used for sequence packing."""
    return TextEncoder(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted on the training split."""
    documents = repartition_small_scan(read(spark, data_dir, "documents"))
    profiles = LanguageProfiles.learn(documents.filter(~is_held_out()))
    prediction = profiles.identify("text").alias("found")
    scored = documents.select("doc_id", is_held_out().alias("held_out"), prediction)
    return scored.select("doc_id", "held_out", "found.*")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report its best match."""
    documents = repartition_small_scan(read(spark, data_dir, "documents"))
    matches = Decontaminator().matches(documents, read(spark, data_dir, "benchmark"))
    best_match = F.get("matches", 0)
    return matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.zeroifnull(best_match["similarity"]).alias("similarity"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "start_word", "n_words")
        ),
    )


def token_blocks(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read back each one's location and checksum."""
    encoder = TextEncoder(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    path = path or new_scratch_path(spark, "tokens")
    return TokenStore.write(
        read(spark, data_dir, "documents"), path, encoder
    ).checksums()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from its text and its site.

    The site is parsed from ``source``. If the URL has no directory, the language is used as the
    path instead, since most sites keep each language in its own directory.
    """
    documents = repartition_small_scan(read(spark, data_dir, "documents"))
    host, directory = parse_url_levels("source")
    path = F.coalesce(F.nullif(directory, F.lit("")), "lang")
    return QualityModel().score(documents, read(spark, data_dir, "labels"), host, path)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return every piece with its checksum."""
    documents = repartition_small_scan(read(spark, data_dir, "documents"))
    return explode_pieces(
        pack_documents(documents, load_packing_encoder(tokenizer_dir))
    ).drop("token_ids")


def page_archive(
    spark: SparkSession, data_dir: str, path: str | None = None, delivery: str = "pages"
) -> DataFrame:
    """Archive all pages as WARC records, and summarise each page from its reconstructed record."""
    archive = ContentArchive(spark, path or new_scratch_path(spark, "archive"))
    archive.add(warc.build_page_records(read(spark, data_dir, "pages")), delivery)
    return warc.summarise_page_records(warc.split_records(archive.records()))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(width=4, percent=85).components(
        repartition_small_scan(read(spark, data_dir, "documents"))
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, path: str | None = None, increments: int = 2
) -> DataFrame:
    """Add all documents to a digest index, and report for each which copy of its text is kept."""
    return DigestIndex(spark, path).add(read(spark, data_dir, "documents"), increments)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the license notices in its text."""
    return scan_licenses(
        repartition_small_scan(read(spark, data_dir, "documents"))
    ).drop("notices")


def shard_placement(
    spark: SparkSession, data_dir: str, path: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents to shard directories, and return each one's slot, shard and text size."""
    path = path or new_scratch_path(spark, "shards")
    sharded = ShardTable.numbered(shards).write(
        read(spark, data_dir, "documents"), path
    )
    text_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    return sharded.select("doc_id", "slot", "shard", text_bytes.alias("text_bytes"))


JOBS = {
    job.__name__: job
    for job in (
        language_id,
        decontamination,
        token_blocks,
        quality_scores,
        packed_pieces,
        page_archive,
        jaccard_components,
        exact_duplicates,
        license_notices,
        shard_placement,
    )
}
