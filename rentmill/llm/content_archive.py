"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated payloads, keyed, bucketed and sorted by SHA-256 digest. ``heads``
stores each record's raw header bytes with the digest and size of its payload. Joining the two
reconstructs the original records byte for byte, and every payload is verified on read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.llm import warc
from rentmill.llm.buckets import BucketedTable
from rentmill.operators.skew import Lookup, least_per_key
from rentmill.sources import files

_HEADER_SCHEMA = "head binary, digest string, size bigint"
# Maximum headers per payload in the bucketed join. Digests with more are hot keys, and their
# payloads are joined through a separate lookup to avoid skew.
_HEADERS_PER_PAYLOAD = 16


class ContentArchive:
    """A WARC archive at ``path``, created if it does not exist.

    Args:
        buckets: Number of payload buckets for a new archive. Use roughly one per gigabyte.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.heads_path = f"{path}/heads"
        self.payloads = BucketedTable(
            spark,
            f"{path}/payloads",
            "digest string, payload binary",
            "digest",
            buckets,
        )
        files.claim(spark, self.heads_path)

    def add(self, records: DataFrame, batch_name: str) -> None:
        """Store a named batch of records with ``head`` and ``payload`` columns.

        Payloads are written before headers, so a stored header never references a missing payload.
        An already committed batch is rejected; an interrupted one can be retried. Duplicate records
        are preserved, and a null header or payload is treated as empty. The job fails if a response
        record declares a hex SHA-256 digest that does not match its payload.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_name):
            raise ValueError(f"{batch_name!r} cannot name a folder")
        if batch_name in self.deliveries():
            raise FileExistsError(
                f"the delivery {batch_name} is in the archive already"
            )
        header, payload = (F.coalesce(name, F.lit(b"")) for name in ("head", "payload"))
        df = records.select(header.alias("head"), payload.alias("payload"))
        df = df.withColumn("digest", F.sha2("payload", 256))
        declared_digest = F.lower(
            warc.get_header_field(F.col("head"), "WARC-Payload-Digest")
        )
        declared_digest = F.regexp_extract(
            declared_digest, r"^sha-?256:([0-9a-f]{64})$", 1
        )
        is_response = warc.get_header_field(F.col("head"), "WARC-Type") == "response"
        is_mismatch = (
            is_response & (declared_digest != "") & (declared_digest != F.col("digest"))
        )
        error = F.raise_error(
            F.concat(F.lit("a payload lacks its stated digest "), declared_digest)
        )
        verified_digest = (
            F.when(is_mismatch, error).otherwise(F.col("digest")).alias("digest")
        )

        unique_payloads_df = least_per_key(
            df.select("digest", "payload"), ["digest"], ["digest"]
        )
        self.payloads.append_new(unique_payloads_df)
        headers_df = df.select(
            "head", verified_digest, F.length("payload").cast("long").alias("size")
        )
        attempt = len(
            files.list_child_names(self.spark, f"{self.heads_path}/{batch_name}")
        )
        headers_df.write.parquet(
            f"{self.heads_path}/{batch_name}/{attempt}", compression="zstd"
        )
        files.touch(self.spark, f"{self.heads_path}/_complete/{batch_name}@{attempt}")

    def deliveries(self) -> dict[str, str]:
        """Return the header directory of each committed batch, keyed by batch name."""
        marker_names = files.list_child_names(
            self.spark, f"{self.heads_path}/_complete"
        )
        commits = (name.split("@") for name in marker_names)
        return {
            name: f"{self.heads_path}/{name}/{attempt}" for name, attempt in commits
        }

    def heads(self) -> DataFrame:
        """Return each record's ``head``, ``digest`` and ``size`` without reading payloads."""
        return self.spark.read.schema(_HEADER_SCHEMA).parquet(
            *self.deliveries().values()
        )

    def records(self) -> DataFrame:
        """Return each record's ``head``, ``payload`` and reconstructed ``content``.

        The job fails if it reads a payload that is missing or does not match its digest.
        """
        headers_df = self.heads()
        payloads_df = self.payloads.read()
        counts_df = headers_df.groupBy("digest").count()
        counts_df = counts_df.filter(F.col("count") > _HEADERS_PER_PAYLOAD)
        hot_digests = Lookup(counts_df.select("digest"), ["digest"])
        hot_payloads = Lookup(
            hot_digests.table.join(payloads_df, "digest", "left"), ["digest"]
        )
        cold_df = hot_digests.join(headers_df, "left_anti").join(
            payloads_df, "digest", "left"
        )
        joined_df = cold_df.unionByName(hot_payloads.join(headers_df))

        is_valid = F.expr("sha2(payload, 256) = digest AND length(payload) = size")
        error = F.raise_error(F.concat(F.lit("missing or damaged payload "), "digest"))
        payload = F.when(is_valid, F.col("payload")).otherwise(error).alias("payload")
        content = F.concat("head", "payload", F.lit(warc.RECORD_END.encode()))
        return joined_df.select("head", payload).withColumn("content", content)
