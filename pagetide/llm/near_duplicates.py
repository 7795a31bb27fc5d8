"""Cluster near-duplicate documents by the exact Jaccard similarity of their shingle sets.

Uses a size-aware set similarity join (Deng, Tao and Li, 2018). With shingles ordered rarest first,
the first two shingles that matching sets share fall within a short *prefix* of each. Sets with a
short prefix are *light* and are joined on its two-element subsets. Sets with a long prefix are
*heavy* and scan the posting list of each prefix shingle. The boundary minimises the total cost.

Both subsets and shingles are keys of *posting lists*. A list may hold a third of the corpus, so its
pairs are never fully enumerated. Each set is first compared with the representative (most typical
set) of each of its shingle lists, which connects near duplicates with one comparison each. Only
sets that could still match another component proceed to the light/heavy join, which compares only
sets in different components.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import join_results, exclude_rows
from pagetide.llm.shingles import (
    SET_KEYS,
    document_sets,
    candidate_sets,
    min_overlap,
    ordered_sets,
)
from pagetide.operators.graphs import connected_components
from pagetide.operators.joins import LookupTable, salted_join
from pagetide.operators.ranking import top_n_per_group
from pagetide.plans.lineage import evaluate_once, stage

logger = logging.getLogger(__name__)

# Maximum prefix length considered by the cost model; longer prefixes have thousands of subsets.
_LONGEST_LIGHT_PREFIX = 64
# Posting lists with at most this many components are searched without a representative pass.
_FEW_COMPONENTS = 16
# The two set ids of a candidate pair, followed by their component ids.
_PAIR_COLUMNS = ("id", "other_id", "a", "b")


def near_duplicate_components(
    docs: DataFrame, words: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size``.

    A document's shingles are its distinct n-grams of ``words`` words; a shorter document forms a
    single shingle. Two documents match if their Jaccard similarity is at least ``percent`` percent.
    Matches form connected components, each with its minimum ``doc_id`` as its id and its row count
    as its size.

    A text with no words has an empty set and matches nothing, not even its duplicates. Duplicate
    rows with words do match. ``boundary`` overrides the maximum light prefix length and never
    affects the result.
    """
    return join_results(
        docs,
        stage(
            _assign_document_components(docs, words, percent, boundary).drop(
                "first", "rows"
            )
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per component, keeping the lowest ``doc_id``."""
    components = stage(_assign_document_components(docs, words, percent, None))
    is_representative = F.col("row") == F.col("first")
    unique_docs = exclude_rows(
        docs, components.where(~is_representative | (F.col("rows") > 1))
    )
    duplicate_keys = components.where(is_representative & (F.col("rows") > 1)).select(
        "row"
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_results(docs, duplicate_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def jaccard_join(
    docs: DataFrame, words: int = 5, percent: int = 80, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Each set is represented by its minimum ``doc_id``. The first result holds the edges ``(doc_id,
    other_id, similarity)`` between representatives, smaller id first. The second holds ``(doc_id,
    representative)`` for each row with words. The edge count is quadratic in the size of a
    near-duplicate cluster; :func:`near_duplicate_components` avoids enumerating all edges.
    """
    members, candidates, sets = _prepare_shingle_sets(docs, words, percent)
    postings = _entries(sets.withColumn("component", F.col("id")), percent, boundary)
    edges = stage(_verified(_pairs_across_components(postings), sets, percent))

    members = members.where("size > 0").select("row.doc_id", *SET_KEYS)
    representatives = stage(
        members.groupBy(*SET_KEYS).agg(F.min("doc_id").alias("representative"))
    )
    id_mapping = stage(
        candidates.join(representatives, SET_KEYS).select("id", "representative")
    )
    for side in "ab":
        edges = LookupTable(id_mapping.toDF(side, f"{side}_id")).join_to(edges, [side])
    endpoints = F.least("a_id", "b_id").alias("doc_id"), F.greatest(
        "a_id", "b_id"
    ).alias("other_id")
    membership = LookupTable(representatives).join_to(members, SET_KEYS).drop(*SET_KEYS)
    return edges.select(*endpoints, "similarity").distinct(), membership


def choose_boundary(sets: DataFrame, percent: int) -> int:
    """Return the light prefix length limit that minimises the estimated join cost.

    A light set's cost is its number of subsets. A heavy set's cost is the number of components in
    its posting lists. Components are not known yet, so they are approximated by grouping sets on
    their minimum shingle.
    """
    postings = sets.select(
        F.least(
            F.size(_prefix_shingles(percent)), F.lit(_LONGEST_LIGHT_PREFIX + 1)
        ).alias("length"),
        F.array_min("shared").alias("family"),
        _prefix_shingles(percent).alias("prefix"),
    ).select("length", "family", F.explode("prefix").alias("shingle"))
    group_counts = stage(
        postings.groupBy("shingle").agg(F.count_distinct("family").alias("families"))
    )
    short_prefix_postings = postings.where(F.col("length") <= _LONGEST_LIGHT_PREFIX)
    costs = (
        salted_join(
            short_prefix_postings,
            group_counts.where("families > 1"),
            ["shingle"],
            "left",
        )
        .groupBy("length")
        .agg(F.sum((F.col("length") - 1) / 2 - F.coalesce("families", F.lit(1))))
    )
    best_length, min_cost, total_cost = 0, 0.0, 0.0
    for length, cost_delta in sorted(costs.collect()):
        total_cost += cost_delta
        if total_cost < min_cost:
            best_length, min_cost = length, total_cost
    return best_length


def _prepare_shingle_sets(
    docs: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the row-to-set mapping, the candidate sets, and their shared shingles."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be within 1 to 100 percent"
        )
    members = document_sets(docs, words, percent)
    candidates = candidate_sets(members, percent)
    return members, candidates, ordered_sets(docs, candidates, words, percent)


def _assign_document_components(
    docs: DataFrame, words: int, percent: int, boundary: int | None
) -> DataFrame:
    """Return the component assignment for each ``row`` key.

    ``rows`` counts the input rows with that key, and ``first`` is the component's representative.
    """
    members, candidates, sets = _prepare_shingle_sets(docs, words, percent)
    labels = _label_set_components(sets, percent, boundary)

    set_components = stage(candidates.join(labels, "id").select(*SET_KEYS, "component"))
    rows = members.groupBy("row", *SET_KEYS).agg(F.count("*").alias("rows"))
    rows = LookupTable(set_components).join_to(rows, SET_KEYS, "left", stored=members)
    group_key = F.struct(
        "component",
        F.when(F.col("component").isNull(), F.struct(*SET_KEYS)).alias("set"),
        F.when(F.col("size") == 0, F.col("row")).alias("row"),
    )
    rows = stage(rows.select("row", "rows", "size", group_key.alias("group")))
    groups = rows.groupBy("group").agg(
        F.min_by("row", F.struct(F.col("row.doc_id").isNull(), "row")).alias("first"),
        F.sum("rows").alias("component_size"),
    )
    duplicate_groups = stage(groups.where("component_size > 1 AND group.row IS NULL"))
    representative = F.coalesce("first", "row")
    return (
        LookupTable(duplicate_groups)
        .join_to(rows, ["group"], "left")
        .select(
            "row",
            "rows",
            F.col("size").alias("n_shingles"),
            representative.alias("first"),
            representative["doc_id"].alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )


def _label_set_components(
    sets: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Assign a ``component`` label to each set ``id``."""

    def verify_and_merge(labels: DataFrame, pairs: DataFrame) -> DataFrame:
        return _merge_components(labels, _verified(pairs, sets, percent))

    singletons = sets.withColumn("component", F.col("id"))
    inverted_index = _entries(singletons, percent, boundary=0)
    labels = verify_and_merge(
        singletons.select("id", "component"),
        _pairs_with_representatives(inverted_index),
    )

    unresolved = stage(
        sets.join(_unresolved_sets(_relabel_entries(inverted_index, labels)), "id")
    )
    postings = _entries(unresolved, percent, boundary)
    if _has_large_posting_list(postings):
        labels = verify_and_merge(labels, _pairs_with_representatives(postings))
        postings = _relabel_entries(postings, labels)
    return verify_and_merge(labels, _pairs_across_components(postings))


def _unresolved_sets(inverted_index: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` of each set that could match another component.

    There are no false negatives: matching sets pass the size filter in their first common list.
    """
    size_bounds = inverted_index.groupBy("list", "size", "component").agg(
        F.max("reach").alias("reach")
    )
    # The top two components by reach suffice for each size, since at most one is the set's own.
    top_bounds = top_n_per_group(
        size_bounds, ["list", "size"], [F.desc("reach"), "component"], 2, "rank"
    )
    candidates = F.collect_list(F.struct("size", "reach", "component")).alias("rivals")
    has_multiple_components = (F.min("component") != F.max("component")).alias("mixed")
    posting_lists = stage(
        top_bounds.groupBy("list")
        .agg(candidates, has_multiple_components)
        .where("mixed")
        .drop("mixed")
    )
    match_condition = (
        "other.component != component AND size <= other.reach AND other.size <= reach"
    )
    matched = salted_join(inverted_index, posting_lists, ["list"]).where(
        f"exists(rivals, other -> {match_condition})"
    )
    return matched.select("id", "component").distinct()


def _entries(sets: DataFrame, percent: int, boundary: int | None) -> DataFrame:
    """Return one posting per set and index key, including the set's ``component``.

    ``reach`` is the maximum size of a matching set, assuming the key holds the first shingles they
    share. Light sets are also indexed by single shingle so that heavy sets can find them; those
    postings are marked ``passive``. A set that could match on just one shingle is treated as heavy.
    """
    boundary = choose_boundary(sets, percent) if boundary is None else boundary
    logger.info("sets with a prefix of up to %d shingles are light", boundary)
    size, prefix = F.col("size"), F.col("prefix")
    is_light = (F.size(prefix) <= boundary) & (min_overlap(size, percent) > 1)
    set_columns = ("id", "size", "rarity", "component")
    sets = sets.select(
        *set_columns,
        F.size("shared").alias("n_shared"),
        _prefix_shingles(percent).alias("prefix"),
    )
    exploded = sets.select("*", F.posexplode(prefix).alias("position", "shingle"))

    def build_postings(
        rows: DataFrame, key: Column, prior_overlap: int, passive: Column
    ) -> DataFrame:
        max_overlap = (F.col("n_shared") - F.col("position") + prior_overlap).cast(
            "bigint"
        )
        max_match_size = F.floor(max_overlap * (100 + percent) / percent) - size
        posting_columns = (
            key.alias("list"),
            max_match_size.alias("reach"),
            passive.alias("passive"),
        )
        eligible = rows.where(max_overlap >= min_overlap(size, percent))
        return eligible.select(*set_columns, *posting_columns)

    preceding_shingles = F.slice(prefix, 1, F.col("position"))
    subsets = exploded.where(is_light).withColumn(
        "before", F.explode(preceding_shingles)
    )
    subset_postings = build_postings(
        subsets, F.xxhash64("before", "shingle"), 1, F.lit(False)
    )
    return stage(
        build_postings(exploded, F.col("shingle"), 0, is_light).union(subset_postings)
    )


def _has_large_posting_list(postings: DataFrame) -> bool:
    component_counts = (
        _smaller_side_candidates(postings)
        .groupBy("list")
        .agg(F.count_distinct("component").alias("n"))
    )
    return not component_counts.where(F.col("n") > _FEW_COMPONENTS).isEmpty()


def _pairs_with_representatives(postings: DataFrame) -> DataFrame:
    """Pair each set with its posting lists' representatives, skipping same-component pairs."""
    representative = F.min(
        F.struct("rarity", "id", "size", "reach", "passive", "component")
    ).alias("other")
    representatives = stage(
        _smaller_side_candidates(postings).groupBy("list").agg(representative)
    )
    pairs = salted_join(postings, representatives, ["list"]).where(_is_candidate_pair())
    return (
        pairs.select("id", "other.id", "component", "other.component")
        .toDF(*_PAIR_COLUMNS)
        .where("a != b")
    )


def _pairs_across_components(postings: DataFrame) -> DataFrame:
    """Return all cross-component pairs that share a posting list and pass the size filter.

    Each set is joined to one summary row per component first, then only to the qualifying members.
    """
    group_keys = ["list", "component", "size", "passive"]
    size_bounds = (
        _smaller_side_candidates(postings)
        .groupBy(*group_keys)
        .agg(F.max("reach").alias("reach"))
    )
    summaries = size_bounds.groupBy("list", F.col("component").alias("b")).agg(
        F.collect_list(F.struct("size", "reach", "passive")).alias("cells")
    )
    probes = (
        salted_join(postings, stage(summaries), ["list"])
        .where("component != b")
        .withColumn("other", F.explode("cells"))
        .where(_is_candidate_pair())
        .select(
            F.struct("id", "size", "component").alias("probe"),
            "list",
            F.col("b").alias("component"),
            "other.size",
            "other.passive",
        )
    )
    pairs = salted_join(
        _smaller_side_candidates(postings), stage(probes), group_keys
    ).where("probe.size <= reach")
    return pairs.select("probe.id", "id", "probe.component", "component").toDF(
        *_PAIR_COLUMNS
    )


def _smaller_side_candidates(postings: DataFrame) -> DataFrame:
    """Filter to postings whose set could be the smaller side of a matching pair."""
    return postings.where("reach >= size")


def _is_candidate_pair() -> Column:
    return F.expr(
        "size <= other.reach AND other.size <= reach AND NOT (passive AND other.passive)"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the components ``(a, b)`` and ``similarity`` of pairs that meet the threshold."""
    pairs = stage(pairs.distinct())
    left_sets = sets.select("id", "size", "shared")
    right_sets = left_sets.toDF("other_id", "other_size", "other_shared")
    joined = salted_join(
        salted_join(pairs, left_sets, ["id"]), right_sets, ["other_id"], stored=pairs
    )
    intersection_size = F.size(F.array_intersect("shared", "other_shared")).cast(
        "bigint"
    )
    joined = evaluate_once(joined, common=intersection_size)
    union_size = F.col("size") + F.col("other_size") - F.col("common")
    matches = joined.where(100 * F.col("common") >= percent * union_size)
    return matches.select("a", "b", (F.col("common") / union_size).alias("similarity"))


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated labels."""
    component_mapping = LookupTable(
        connected_components(edges).toDF("component", "merged")
    )
    joined = component_mapping.join_to(labels, ["component"], "left")
    return stage(
        joined.select("id", F.coalesce("merged", "component").alias("component"))
    )


def _relabel_entries(postings: DataFrame, labels: DataFrame) -> DataFrame:
    return stage(LookupTable(labels).join_to(postings.drop("component"), ["id"]))


def _prefix_shingles(percent: int) -> Column:
    """Return the prefix that must contain the first two shingles shared with any matching set."""
    max_unmatched = F.size("shared") - min_overlap(F.col("size"), percent).cast("int")
    return F.slice("shared", 1, max_unmatched + 2)
