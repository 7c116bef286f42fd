"""Jobs that detect and recover from changes to the site's markup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentmill.operators import layouts, repair
from rentmill.operators.skew import join_lookup
from rentmill.schemas import FETCH_KEY, PAGE_KEY
from rentmill.settings import DEFAULT_SITE, Site
from rentmill.sources.inputs import read_bodies, read_table
from rentmill.sources.outputs import Outputs
from rentmill.workspace import materialize


def page_template_clusters(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Cluster response bodies by layout and write the cluster summaries to ``layout_clusters``.

    A redesign or A/B test appears as a cluster with ``missing_steps`` and ``added_steps``. A new
    kind of block page appears as a cluster with no ``known_blocks``.
    """
    clustered = layouts.cluster_bodies(read_bodies(spark, data_dir, "fetches"), site)
    outputs = Outputs(spark, output_root)
    clusters = outputs.save("layout_clusters", layouts.describe_clusters(clustered))
    cluster_attributes = clusters.select("cluster", "cluster_fetches", "added_steps")
    return join_lookup(clustered, cluster_attributes, ["cluster"]).select(
        *FETCH_KEY, *PAGE_KEY, "template", *cluster_attributes.columns, "missing_steps"
    )


def selector_repair(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    *,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Learn new selectors from published adverts and recover the units the old selectors missed.

    Writes the selectors and their scores to ``learned_selectors``, ready to be added to the site
    settings, and the recovered records to ``recovered_units``.
    """
    outputs = Outputs(spark, output_root)
    listings = read_table(spark, data_dir, "listings")
    damaged = materialize(
        repair.find_damaged_pages(read_bodies(spark, data_dir, "fetches"), site)
    )
    container_selectors = materialize(
        repair.learn_container_selectors(damaged, listings, site)
    )
    patched_site = repair.with_fallbacks(
        site, repair.collect_selectors(container_selectors)
    )
    field_selectors = repair.learn_fields(damaged, listings, patched_site)
    selectors = repair.collect_selectors(
        outputs.save("learned_selectors", container_selectors.union(field_selectors))
    )
    return outputs.save(
        "recovered_units", repair.recover_units(damaged, selectors, site)
    )
