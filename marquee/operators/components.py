"""Connected components of a bipartite graph by alternating minimum labels.

Every right-side node (a movie) starts labelled with its own id. Each round
gives every left-side node (a user) the smallest label among its neighbours,
then every right-side node the smallest label among its neighbours, and follows
that label to the one its node had; the labels only fall, and when a round changes none, each node holds the
smallest right-side id it can reach. A round is two joins of the edge table
with one-row-per-node label tables, followed by partially aggregated
``min``; hot nodes on either side are salted, and the edge table is stored
bucketed for each join side so that rounds shuffle only labels. The labels
are checkpointed to the shared folder after every round, so lineage stays
one round long and a lost executor costs at most one round. Joins with a label
for each node are merge joins: Spark would send small label tables to every
task through the driver, again in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import SALT, heavy_keys, salt_small_side, shuffle_partitions, stored_for_joins
from marquee.session import checkpointed

_FIRST = "_first"


def _spread(stored: DataFrame, key: str, labels: DataFrame, heavy: list, salts: int, to: str) -> DataFrame:
    """Smallest neighbour label per ``to`` node; ``stored`` is the bucketed edge table."""
    joined = stored.join(salt_small_side(labels, key, heavy, salts).hint("merge"), [key, SALT])
    return joined.groupBy(to).agg(F.min("label").alias("label"))


def _follow(spread: DataFrame, labels: DataFrame, right: str) -> DataFrame:
    """Replace each label by the label that the node of that name had.

    Labels fall fast along long chains, as every step is twice the last one.
    Many nodes share a label, so each label is looked up once, and only labels
    that lead on to another one are joined to the nodes.
    """
    known = labels.where(F.col(right) != F.col("label")).select(F.col(right).alias("label"), F.col("label").alias("next"))
    steps = spread.select("label").distinct().join(known.hint("merge"), "label")
    return spread.join(steps, "label", "left").select(right, F.coalesce("next", "label").alias("label"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component labels ``(right, label)`` and ``(left, label)`` of an edge table.

    ``edges`` holds one row per edge with non-NULL ends; repeats are allowed.
    The label of a component is its smallest ``right`` id.
    """
    # A left node joins its neighbours to the smallest of them. These links
    # are far fewer than the edges where many left nodes have the same one.
    first = edges.groupBy(left).agg(F.min(right).alias(_FIRST))
    joined = checkpointed(edges.select(left, right).join(first, left).select(_FIRST, right).distinct())
    apart = joined.where(F.col(_FIRST) != F.col(right))
    links = checkpointed(apart.union(apart.select(_FIRST, F.col(_FIRST))).distinct())
    labels = _linked(links, _FIRST, right)
    every = joined.select(right).distinct().join(labels.hint("merge"), right, "left")
    every = every.select(right, F.coalesce("label", right).alias("label"))
    every = checkpointed(every)
    return every, first.join(every.withColumnRenamed(right, _FIRST), _FIRST).select(left, "label")


def _linked(links: DataFrame, left: str, right: str) -> DataFrame:
    """``right, label``: the smallest ``right`` node that each one reaches over ``links``, which are stored and differ."""
    degree_left = links.groupBy(left).agg(F.count(F.lit(1)).alias("n"))
    degree_right = links.groupBy(right).agg(F.count(F.lit(1)).alias("n"))
    heavy_left = heavy_keys(degree_left, left, "n")
    heavy_right = heavy_keys(degree_right, right, "n")
    salts = parts = shuffle_partitions(links)
    # The edges never change: store them once per join side, bucketed, so
    # that every round moves only the label tables.
    with (
        stored_for_joins(links, right, heavy_right, salts, parts) as by_right,
        stored_for_joins(links, left, heavy_left, salts, parts) as by_left,
    ):
        labels = checkpointed(links.select(right).distinct().withColumn("label", F.col(right)))
        while True:
            left_labels = _spread(by_right, right, labels, heavy_right, salts, left)
            spread = _spread(by_left, left, left_labels, heavy_left, salts, right)
            new_labels = checkpointed(_follow(spread, labels, right))
            changed = (
                new_labels.alias("n")
                .join(labels.alias("o").hint("merge"), right)
                .where(F.col("n.label") != F.col("o.label"))
                .limit(1)
                .count()
            )
            labels = new_labels
            if changed == 0:
                break
        return labels


def component_sizes(right_labels: DataFrame, left_labels: DataFrame, right: str) -> DataFrame:
    """``right, component, users, movies``: each right node with its component's sizes."""
    lefts = left_labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("users"))
    rights = right_labels.groupBy(F.col("label").alias("component")).agg(F.count(F.lit(1)).alias("movies"))
    sizes = lefts.join(rights, "component")
    return right_labels.select(right, F.col("label").alias("component")).join(sizes, "component").select(
        right, "component", "users", "movies"
    )
