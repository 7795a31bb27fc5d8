"""Mix sources by weight under a token budget, using a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's allocation is capped at its
capacity, and the shortfall is redistributed to its siblings. It moves up a level only when all
siblings are at capacity. Each leaf then samples documents in seeded order, over multiple epochs if
needed, until its budget is met. This module uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.operators.joins import LookupTable
from pagetide.plans.lineage import stage
from pagetide.plans.names import unique_column_name


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a grouping column and the relative weights of its values.

    Keys in ``weights`` are column values or full paths from the root; paths take precedence. Null
    and unlisted values use ``default``. Nodes with weight 0 are never sampled.
    """

    column: str | Column
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.column} must not be negative")


@dataclass(frozen=True)
class Recipe:
    """The hierarchy and token budget of a mixture.

    The budget is ``tokens`` if set, otherwise the fraction ``share`` of the input tokens. Each
    document is sampled at most ``max_epochs`` times, even if that leaves the budget unmet.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def word_count(text: str = "text") -> Column:
    """Count whitespace-separated words as an approximation of the token count."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("bigint")


def plan_budgets(docs: DataFrame, recipe: Recipe, tokens: Column | str) -> DataFrame:
    """Return the ``path``, total ``tokens``, ``capacity`` and ``budget`` of each node."""
    levels = _compute_budgets(_document_sizes(docs, recipe, tokens), recipe)
    nodes = (level.select("path", "tokens", "capacity", "budget") for level in levels)
    return reduce(DataFrame.union, nodes)


def mix(
    docs: DataFrame, recipe: Recipe, tokens: Column | str, epoch_column: str = "epoch"
) -> DataFrame:
    """Return each sampled row once per epoch that includes it; ``tokens`` is its token count.

    Documents are sampled in order until their leaf's budget is met, so a leaf overshoots by less
    than one document. Rows with the same id in a leaf are included or excluded together. Null and
    negative token counts are treated as 0, and a leaf with no tokens produces no rows. Text is
    shuffled only if the leaf table is too large to broadcast.
    """
    sizes = stage(_document_sizes(docs, recipe, tokens))
    leaves = _compute_budgets(sizes, recipe)[-1].where("budget > 0")
    epoch_exprs = ("budget div tokens AS full", "budget % tokens AS rest")
    leaves = stage(leaves.selectExpr("path", "rows", *epoch_exprs))
    plans = leaves.join(_find_cutoff_ranks(sizes, leaves, recipe.seed), "path", "left")

    path_col, plan_col = (
        unique_column_name(prefix, docs) for prefix in ("path", "plan")
    )
    plans = stage(
        plans.select(
            F.col("path").alias(path_col), F.struct("full", "last").alias(plan_col)
        )
    )
    rows = LookupTable(plans).join_to(
        docs.withColumn(path_col, _path(recipe)), [path_col]
    )
    full_epochs = F.col(plan_col)["full"]
    in_partial_epoch = (
        _sampling_rank(recipe.seed, full_epochs) <= F.col(plan_col)["last"]
    )
    epochs = F.sequence(
        F.lit(0),
        F.when(in_partial_epoch, full_epochs).otherwise(full_epochs - 1).cast("int"),
    )
    sampled = rows.where(in_partial_epoch | (full_epochs > 0))
    return sampled.withColumn(epoch_column, F.explode(epochs)).drop(path_col, plan_col)


def _path(recipe: Recipe) -> Column:
    level_columns = (level.column for level in recipe.levels)
    columns = (
        F.col(column) if isinstance(column, str) else column for column in level_columns
    )
    return F.array(*(column.cast("string") for column in columns))


def _sampling_rank(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, "doc_id")


def _document_sizes(docs: DataFrame, recipe: Recipe, tokens: Column | str) -> DataFrame:
    size = F.greatest(tokens, F.lit(0)).cast("bigint")
    return docs.select(_path(recipe).alias("path"), "doc_id", size.alias("tokens"))


def _compute_budgets(sizes: DataFrame, recipe: Recipe) -> list[DataFrame]:
    """Sum capacities bottom-up, allocate budgets top-down, and return the levels root first."""
    nodes = sizes.groupBy("path").agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("rows")
    )
    nodes = stage(nodes).withColumn("capacity", F.col("tokens") * recipe.max_epochs)
    child_levels = []
    for depth, level in reversed(list(enumerate(recipe.levels))):
        nodes = nodes.withColumns(
            {"weight": _weight(level), "parent": F.slice("path", 1, depth)}
        )
        nodes = nodes.withColumn("capacity", F.expr("if(weight > 0, capacity, 0)"))
        child_levels.append(nodes)
        sums = (F.sum(name).alias(name) for name in ("tokens", "capacity"))
        nodes = nodes.groupBy(F.col("parent").alias("path")).agg(*sums)

    target_tokens = (
        F.floor(F.col("tokens") * recipe.share)
        if recipe.tokens is None
        else recipe.tokens
    )
    levels = [
        nodes.withColumn("budget", F.least(F.lit(target_tokens), F.col("capacity")))
    ]
    for children in reversed(child_levels):
        parent_budgets = levels[-1].select(
            F.col("path").alias("parent"), F.col("budget").alias("purse")
        )
        levels.append(_allocate_child_budgets(children.join(parent_budgets, "parent")))
    return levels


def _weight(level: MixtureLevel) -> Column:
    weight = F.lit(float(level.default))
    for key_type, key in ((str, F.element_at("path", -1)), (tuple, F.col("path"))):
        map_args = [
            F.lit(arg)
            for name, value in level.weights.items()
            if isinstance(name, key_type)
            for arg in (name if key_type is str else list(name), float(value))
        ]
        if map_args:
            weight = F.coalesce(F.try_element_at(F.create_map(*map_args), key), weight)
    return weight


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget (``purse``) into integer child budgets that sum to it.

    Children are ordered by capacity-to-weight ratio. A child is saturated (``drained``) if its
    share of the budget left by earlier siblings is at least its capacity. Saturated children are
    allocated their full capacity, and the others split the remainder by weight.
    """
    weight = F.col("weight")
    capacity = F.col("capacity")
    parent_budget = F.col("purse")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.try_divide(capacity, weight), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = parent_budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    children = children.withColumn(
        "drained", capacity * remaining_weight <= remaining_budget * weight
    )

    is_saturated = F.col("drained")
    remainder = parent_budget - F.sum(F.when(is_saturated, capacity).otherwise(0)).over(
        sibling_window
    )
    unsaturated_weight = F.sum(F.when(~is_saturated, weight))
    cumulative_budget = remainder * F.try_divide(
        unsaturated_weight.over(running_window), unsaturated_weight.over(sibling_window)
    )
    children = children.withColumn(
        "reached", F.zeroifnull(F.round(cumulative_budget)).cast("bigint")
    )
    share = F.least(
        F.col("reached") - F.lag("reached", default=0).over(ordered_window), capacity
    )
    return children.withColumn(
        "budget", F.when(is_saturated, capacity).otherwise(share)
    )


def _find_cutoff_ranks(sizes: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Return the rank of the ``last`` sampled document for each leaf with a partial epoch.

    The ranks of a leaf's n documents are split into about sqrt(n) bins. Per-bin token totals
    identify the bin containing the cutoff, so only that bin is sorted, regardless of leaf size.
    """
    ranked = (
        LookupTable(leaves.where("rest > 0"))
        .join_to(sizes, ["path"])
        .withColumn("rank", _sampling_rank(seed, F.col("full")))
        .withColumn("bin", F.expr("shiftright(rank, 63 - int(log2(rows) / 2))"))
    )
    cutoff_bins = LookupTable(stage(_find_budget_cutoff(ranked, "bin")))
    cutoff_bin_rows = cutoff_bins.join_to(ranked.drop("rest"), ["path", "bin"])
    return _find_budget_cutoff(cutoff_bin_rows, "rank").select(
        "path", F.col("rank").alias("last")
    )


def _find_budget_cutoff(ranked: DataFrame, order_col: str) -> DataFrame:
    """Return the ``order_col`` value that exhausts each leaf's remaining budget (``rest``).

    In the result, ``rest`` is the budget still available just before that value.
    """
    totals = ranked.groupBy("path", "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    totals = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return totals.where("rest > 0 AND rest <= tokens").select("path", order_col, "rest")
