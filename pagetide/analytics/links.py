"""Graph analytics on the relationships between authors, sites and titles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.ingest.events import accepted_events
from pagetide.operators.graphs import (
    connected_components,
    compute_pagerank,
    resolve_link_chains,
)
from pagetide.operators.joins import LookupTable, lookup_join
from pagetide.operators.ordered import max_preceding, scan_groups
from pagetide.operators.ranking import last_per_key
from pagetide.plans.lineage import materialize
from pagetide.schemas import LOG_ORDER, PAGE_ORDER
from pagetide.store.pages import has_human_author, has_author, has_site, has_title

# Matches a [[wikilink]] in a comment. The link text cannot contain square brackets.
WIKILINK_PATTERN = r"\[\[([^\[\]]+)\]\]"

_TITLE_KEYS = ["domain", "title"]


def recreations(pages: DataFrame) -> DataFrame:
    """Return titles created more than once on a site, with their first and last creation."""
    creation = F.struct(*PAGE_ORDER, "user_id")
    first, last = F.min(creation), F.max(creation)
    return (
        pages.where(has_site() & has_title())
        .groupBy(*_TITLE_KEYS)
        .agg(
            F.count("*").alias("creations"),
            F.count_distinct("user_id").alias("authors"),
            first["created_at"].alias("first_created_at"),
            first["user_id"].alias("first_user_id"),
            last["created_at"].alias("last_created_at"),
            last["user_id"].alias("last_user_id"),
        )
        .where(F.col("creations") > 1)
    )


def recreation_rings(pages: DataFrame) -> DataFrame:
    """Find the connected components of authors linked by creating the same title.

    Each author of a title is linked only to that title's lowest author id, which yields the same
    components as linking every pair.
    """
    title_authors = materialize(
        pages.where(has_author() & has_site() & has_title())
        .select(*_TITLE_KEYS, "user_id")
        .distinct()
    )
    shared_titles = (
        title_authors.groupBy(*_TITLE_KEYS)
        .agg(F.min("user_id").alias("anchor"), F.count("*").alias("authors"))
        .where(F.col("authors") > 1)
    )
    edges = materialize(
        lookup_join(title_authors, shared_titles, _TITLE_KEYS).select(
            "user_id", "anchor"
        )
    )
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "component")
    component_stats = components.groupBy("component").agg(
        F.min("user_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return (
        lookup_join(components, component_stats, ["component"])
        .join(
            edges.groupBy("user_id").agg(F.count("*").alias("shared_titles")), "user_id"
        )
        .select("user_id", "ring_id", "ring_size", "shared_titles")
    )


def redirect_chains(records: DataFrame) -> DataFrame:
    """Return each logged redirect's final title and status: ``resolved``, ``unseen`` or ``loop``."""
    last_link = F.try_element_at(
        F.regexp_extract_all("comment", F.lit(WIKILINK_PATTERN)), F.lit(-1)
    )
    events = (
        accepted_events(records, comment="comment", is_redirect="page_is_redirect")
        .dropna(subset=_TITLE_KEYS)
        .withColumn(
            "target", F.when(F.col("is_redirect"), F.translate(last_link, " ", "_"))
        )
    )
    titles = materialize(
        last_per_key(events, _TITLE_KEYS, ["created_at", *LOG_ORDER]).select(
            *_TITLE_KEYS, "target"
        )
    )
    redirects = titles.dropna(subset="target").withColumnRenamed("title", "node")
    title_lookup = LookupTable(
        titles.select(*_TITLE_KEYS, F.lit(True)).toDF("domain", "end", "is_seen")
    )
    status = (
        F.when(F.isnull("end"), "loop")
        .when(F.col("is_seen"), "resolved")
        .otherwise("unseen")
    )
    return title_lookup.join_to(
        resolve_link_chains(redirects, ["domain"]), ["domain", "end"], "left"
    ).select(
        "domain",
        F.col("node").alias("title"),
        "target",
        F.col("end").alias("final_title"),
        "hops",
        status.alias("status"),
    )


def site_pagerank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank sites by PageRank over the site transitions between each author's consecutive pages."""
    pages_with_previous = scan_groups(
        pages.where(has_author() & has_site()).select("user_id", *PAGE_ORDER, "domain"),
        ["user_id"],
        PAGE_ORDER,
        previous=max_preceding(F.struct(*PAGE_ORDER, "domain")),
    )
    transitions = materialize(
        pages_with_previous.groupBy("previous.domain", "domain")
        .count()
        .toDF("source", "target", "weight")
    )
    edges = transitions.where("source != target")
    nodes = transitions.select(F.col("target").alias("node")).distinct()

    def sum_edge_weights(node_column: str, output_column: str) -> DataFrame:
        return edges.groupBy(F.col(node_column).alias("node")).agg(
            F.sum("weight").alias(output_column)
        )

    return (
        compute_pagerank(nodes, edges, iterations, damping)
        .join(sum_edge_weights("target", "moves_in"), "node", "left")
        .join(sum_edge_weights("source", "moves_out"), "node", "left")
        .select(F.col("node").alias("domain"), "moves_in", "moves_out", "score")
        .fillna(0)
    )


def author_overlap(pages: DataFrame) -> DataFrame:
    """Return the shared author count and Jaccard index for each site pair with a common author.

    To avoid generating pairs per author, authors with the same sites are aggregated into one
    weighted set, and each task multiplies its sparse set-by-site matrix by its own transpose.
    """

    def count_shared_authors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_sites = batch["sites"].flatten().dictionary_encode()
            codes = encoded_sites.indices.to_numpy()
            weights = batch["count"].to_numpy()
            set_sizes = batch["sites"].value_lengths().to_numpy()
            encoded_sets = pa.ListArray.from_arrays(
                np.append(0, set_sizes.cumsum()), codes
            )
            # Transpose: for each site, ``rows`` holds the indices of the sets that contain it.
            set_indices = np.repeat(np.arange(len(encoded_sets)), set_sizes)[
                np.argsort(codes)
            ]
            for site_code, rows in enumerate(
                np.split(set_indices, np.bincount(codes).cumsum()[:-1])
            ):
                cooccurring_codes = encoded_sets.take(rows).flatten().to_numpy()
                shared_counts = np.bincount(
                    cooccurring_codes, np.repeat(weights[rows], set_sizes[rows])
                )
                nonzero_indices = np.flatnonzero(shared_counts)
                yield pa.record_batch(
                    {
                        "domain_a": encoded_sites.dictionary.take(
                            np.full(len(nonzero_indices), site_code)
                        ),
                        "domain_b": encoded_sites.dictionary.take(nonzero_indices),
                        "shared": shared_counts[nonzero_indices].astype(np.int64),
                    }
                )

    site_sets = (
        pages.where(has_site() & has_human_author())
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("domain")).alias("sites"))
        .groupBy("sites")
        .count()
    )
    cooccurrence_matrix = materialize(
        site_sets.mapInArrow(
            count_shared_authors, "domain_a string, domain_b string, shared bigint"
        )
        .where("domain_a <= domain_b")
        .groupBy("domain_a", "domain_b")
        .agg(F.sum("shared").alias("shared_authors"))
    )
    author_counts = cooccurrence_matrix.where("domain_a = domain_b").select(
        "domain_a", "shared_authors"
    )
    shared_authors = F.col("shared_authors")
    jaccard = shared_authors / (
        F.col("authors_a") + F.col("authors_b") - shared_authors
    )
    return (
        cooccurrence_matrix.where("domain_a < domain_b")
        .join(author_counts.toDF("domain_a", "authors_a"), "domain_a")
        .join(author_counts.toDF("domain_b", "authors_b"), "domain_b")
        .select(
            "domain_a",
            "domain_b",
            "authors_a",
            "authors_b",
            shared_authors,
            jaccard.alias("jaccard"),
        )
    )
