"""Document quality scoring with hierarchical empirical Bayes.

Combines a text classifier with a site-level prior. The prior is the leave-one-out mean quality of
the document's path, shrunk towards the host mean, which is in turn shrunk towards the corpus mean.
Each document contributes its label as evidence, or the classifier's probability if it is
unlabelled. Shrinkage is estimated from the between-path and between-host variance, using the method
of moments on a nested ANOVA (Jewell's hierarchical credibility model, 1975).

All site statistics are sums over the full corpus, partially aggregated before the shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentmill.llm.text_classifier import TextClassifier
from rentmill.operators.skew import Lookup, join_lookup
from rentmill.workspace import materialize

# Bounds on prior strength, in document pseudo-counts. A level with zero variance gets the maximum.
_WEAKEST, _STRONGEST = 1.0, 1e12
# Clip the site prior away from 0 and 1 so that the text score can always outweigh it.
_MIN_PRIOR = 1e-4


class ShrinkagePriors(NamedTuple):
    """Corpus mean quality and the prior strength at each level, in document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def parse_url_levels(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host (lowercased, without ``www.``) and top-level directory.

    The scheme is optional, so a bare source name parses as a host with no directory.
    """
    prefix_pattern = r"^\s*(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?(?i:www\.)?"
    pattern = prefix_pattern + r"([^/?#:]*)(?::\d*)?(?:/([^/?#]*)/)?"
    return F.lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


@dataclass(frozen=True)
class QualityModel:
    """Document quality model trained on a table of labels.

    Attributes:
        label: Name of the 0/1 label column in the labels table, which is keyed by ``doc_id``.
        max_training_rows: Maximum number of labelled documents used to fit the classifier, sampled
            by a hash of doc_id. Site statistics use all labels and all documents.
    """

    label: str = "quality"
    max_training_rows: int = 20_000

    def score(
        self, documents: DataFrame, labels: DataFrame, host: Column, path: Column
    ) -> DataFrame:
        """Return one row per document with doc_id, ``score``, ``keep`` and the score components.

        ``score`` is the posterior probability of good quality, and ``keep`` is true when it is at
        least 0.5. ``text_score`` is the classifier's probability alone; ``host_score`` and
        ``path_score`` are the leave-one-out posterior means at each level.

        Null text is treated as empty. Null hosts are grouped together, as are null paths within a
        host. Label rows with a null label or id are ignored, and multiple labels for one id are
        averaged. Rows are not deduplicated. If there are no labels, every score is 0.5.
        """
        labels_by_doc = labels.dropna(subset=["doc_id", self.label]).groupBy("doc_id")
        mean_label = F.avg(F.col(self.label).cast("double")).alias("label")
        label_lookup = Lookup(labels_by_doc.agg(mean_label), ["doc_id"])
        classifier = self._fit(documents, label_lookup.table)
        predictions = documents.select(
            "doc_id",
            F.coalesce(host.cast("string"), F.lit("")).alias("host"),
            F.coalesce(path.cast("string"), F.lit("")).alias("path"),
            classifier.log_odds("text").alias("log_odds"),
        )
        predictions = label_lookup.join(materialize(predictions), "left")
        predictions = predictions.withColumn(
            "evidence", F.coalesce("label", _sigmoid(F.col("log_odds")))
        )
        scored_df = with_site_scores(materialize(predictions))

        prior = F.least(
            F.greatest("path_score", F.lit(_MIN_PRIOR)), F.lit(1 - _MIN_PRIOR)
        )
        # The classifier's log odds include the training base rate; replace it with the site prior.
        base_log_odds = math.log(classifier.base_rate / (1 - classifier.base_rate))
        score = _sigmoid(F.col("log_odds") - base_log_odds + F.log(prior / (1 - prior)))
        return scored_df.select(
            *("doc_id", score.alias("score"), (F.round(score, 9) >= 0.5).alias("keep")),
            _sigmoid(F.col("log_odds")).alias("text_score"),
            *("host_score", "path_score", "host", "path"),
        )

    def _fit(self, documents: DataFrame, labels: DataFrame) -> TextClassifier:
        matched_labels = labels.join(documents.select("doc_id").distinct(), "doc_id")
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            self.max_training_rows
        )
        sampled_labels = F.broadcast(materialize(sampled_labels))
        training_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        return TextClassifier.fit(training_df, self.max_training_rows)


def with_site_scores(df: DataFrame) -> DataFrame:
    """Add ``host_score`` and ``path_score``, computed from ``host``, ``path`` and ``evidence``."""
    evidence = F.col("evidence")
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(evidence).alias("total"),
            F.sum(evidence * evidence).alias("squares"),
        )
    )
    mean, host_strength, path_strength = estimate_shrinkage(path_stats)
    n, total = F.col("n"), F.col("total")

    def downweight(value: Column, doc_count: Column) -> Column:
        """Scale a path's contribution to its host to at most ``path_strength`` documents."""
        return value * path_strength / (doc_count + path_strength)

    host_stats = path_stats.groupBy("host").agg(
        F.sum(downweight(n, n)).alias("host_n"),
        F.sum(downweight(total, n)).alias("host_total"),
    )
    joined_df = join_lookup(
        df, join_lookup(path_stats, host_stats, ["host"]), ["host", "path"]
    )
    other_n, other_total = n - 1, total - evidence
    host_n = F.col("host_n") - downweight(n, n) + downweight(other_n, other_n)
    host_total = (
        F.col("host_total") - downweight(total, n) + downweight(other_total, other_n)
    )
    host_score = (host_total + host_strength * mean) / (host_n + host_strength)
    path_score = (other_total + path_strength * host_score) / (other_n + path_strength)
    score_cols = (host_score.alias("host_score"), path_score.alias("path_score"))
    return joined_df.select(*df.columns, *score_cols)


def estimate_shrinkage(path_stats: DataFrame) -> ShrinkagePriors:
    """Estimate priors from the evidence's variance components, given per-path counts and sums."""
    n, total = F.col("n"), F.col("total")
    host_stats = path_stats.groupBy("host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.count("*").alias("paths"),
        F.sum(total * total / n).alias("by_path"),
        F.sum(n * n).alias("path_sizes"),
    )
    sums = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.count("*").alias("hosts"),
        F.sum(total * total / n).alias("by_host"),
        F.sum(n * n).alias("host_sizes"),
        F.sum(F.col("path_sizes") / n).alias("nested_sizes"),
    ).first()
    if not sums.hosts:
        return ShrinkagePriors(0.5, _STRONGEST, _STRONGEST)

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares / dof, 0.0) if dof > 1e-9 else 0.0

    within_var = estimate_variance(sums.squares - sums.by_path, sums.n - sums.paths)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - within_var * (sums.paths - sums.hosts),
        sums.n - sums.nested_sizes,
    )
    explained = within_var * (sums.hosts - 1)
    explained += path_var * (sums.nested_sizes - sums.path_sizes / sums.n)
    host_var = estimate_variance(
        sums.by_host - sums.total**2 / sums.n - explained,
        sums.n - sums.host_sizes / sums.n,
    )

    def estimate_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST), _STRONGEST)
            if between_var
            else _STRONGEST
        )

    return ShrinkagePriors(
        sums.total / sums.n, estimate_strength(host_var), estimate_strength(path_var)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
