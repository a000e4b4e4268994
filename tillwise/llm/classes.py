"""Cluster duplicates from verified links, using space proportional to the number of items rather than pairs.

Exact duplicates are collapsed into one representative before any comparison. Tasks that verify pairs emit only
per-item link counts and a spanning forest of the links. Spark then merges the forests into connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tiles import Pairs
from tillwise.operators.frames import alias_columns, explode_rows
from tillwise.sources.storage import checkpoint_as_parquet

LINK_SUMMARY_SCHEMA = "id long, links long, root long"
# Two million keys of one or two longs make a hash table of about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast a materialized key table for a semi or anti join if it is small enough; otherwise let it shuffle."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def summarize_links(rows: pa.RecordBatch, links: Iterator[Pairs]) -> pa.RecordBatch:
    """Return each linked row's ``id``, the sum of its neighbours' ``copies``, and the ``root`` of its component."""
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    root = np.arange(len(ids))
    for left, right in links:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        while (unmerged := root[left] != root[right]).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    return pa.record_batch(
        {"id": ids, "links": link_counts, "root": min_ids[root]}
    ).filter(link_counts > 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``id`` to ``root``, the minimum id in its component, given (``id``, ``root``) edges.

    Root nodes themselves are omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in few iterations even on long chains. Each step is an aggregation and a join,
    so no task has to collect a node's neighbours.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_id = F.col("least")
    edges = edges.select(
        *alias_columns(id=F.greatest("id", "root"), root=F.least("id", "root"))
    )
    while True:
        edges = checkpoint_as_parquet(
            edges.filter(F.col("id") != F.col("root")).distinct(), "star-edges"
        )
        symmetric_edges = edges.select(
            explode_rows(
                {"node": F.col("id"), "other": F.col("root")},
                {"node": F.col("root"), "other": F.col("id")},
            )
        )
        converged = (F.min("other") > node) | (F.count("*") == 1)
        nodes = symmetric_edges.groupBy("node").agg(
            *alias_columns(least=F.least(F.min("other"), node), settled=converged)
        )
        nodes = checkpoint_as_parquet(nodes, "star-nodes")
        if nodes.filter(~F.col("settled")).isEmpty():
            return edges
        large_star_edges = checkpoint_as_parquet(
            symmetric_edges.filter(neighbour > node)
            .join(nodes, "node")
            .select("other", "least"),
            "large-stars",
        )
        small_star_roots = checkpoint_as_parquet(
            large_star_edges.groupBy("other").agg(F.min("least").alias("root")),
            "small-stars",
        )
        edges = large_star_edges.join(small_star_roots, "other").select(
            F.explode(F.array(neighbour, min_id)).alias("id"), "root"
        )


def assign_duplicate_clusters(
    items: DataFrame, representatives: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links`` (linked item count), ``class_id`` (minimum reachable id) and ``kept`` (true for that id).

    ``items`` has an ``id`` and a ``fingerprint`` shared by exact duplicates; items with a null fingerprint are
    never linked. ``representatives`` has one row per fingerprint with its minimum ``id`` and number of ``copies``.
    ``link_summaries`` is the output of ``summarize_links``. Adaptive query execution handles skew from frequent
    fingerprints in the final join.
    """
    link_summaries = checkpoint_as_parquet(link_summaries, "link-summaries")
    clusters = (
        representatives.join(
            link_summaries.groupBy("id").agg(F.sum("links").alias("links")),
            "id",
            "left",
        )
        .join(connected_components(link_summaries), "id", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("class_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    class_id = F.coalesce("class_id", "id")
    return items.join(
        checkpoint_as_parquet(clusters, "linked-classes"), "fingerprint", "left"
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "class_id": class_id,
            "kept": class_id == F.col("id"),
        }
    )
