"""Foreign key operations: parent joins, paginated child lists and referential integrity audits."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from slipcast.functions.effort import total
from slipcast.operators.joins import (
    lookup,
    materialize_unless_scan,
    union_all,
    materialize_with_stats,
)
from slipcast.operators.ranking import with_running_sums
from slipcast.session import session_settings
from slipcast.sources.schemas import ForeignKey
from slipcast.sources.scratch import materialize
from slipcast.sources.tracker import Tracker

PAGE_SIZE = 1000
# Spark sizes tasks by shuffle bytes, but id-only rows are over ten times larger in memory. Tasks are therefore sized by
# row count where the plan allows it, and otherwise by the approximate shuffle size of that many rows.
MEMBERS_PER_TASK = 400_000
SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def join_parent(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Left join children to their parents and add a ``found`` flag. The first column of ``children`` must be its id."""
    joined = lookup(
        children,
        parents.withColumn("found", lit(True)),
        on,
        "left",
        spread_by=children.columns[0],
    )
    return joined.select(
        *children.columns,
        col("found").isNotNull().alias("found"),
        *parents.drop(on).columns,
    )


def paginate_children(
    relations: Mapping[str, tuple[DataFrame, DataFrame]], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each parent's child ids in ascending order, paginated to bound the record size.

    ``relations`` maps a relation name to its parent ids and its distinct (parent id, child id) pairs. A parent without
    children gets one empty page.
    """
    group_keys = ["relation", "parent_id"]
    # Encode relations as integers until the end: in task memory, a name is larger than both of a row's ids.
    indexed = list(enumerate(relations.values()))
    parents = union_all(
        ids.select(lit(i), "*").toDF(*group_keys) for i, (ids, _) in indexed
    )
    with session_settings(parents.sparkSession, SMALL_PARTITION_CONF):
        # Scan children from their source. Materializing only their ids would pack millions of rows into every task.
        children = union_all(
            materialize_unless_scan(pairs)
            .dropna()
            .select(lit(i), "*")
            .toDF(*group_keys, "child_id")
            for i, (_, pairs) in indexed
        )
        large_keys = materialize(
            children.groupBy(*group_keys)
            .count()
            .filter(col("count") > page_size)
            .select(*group_keys)
        )
    # Each parent is added to its own group as a row with a null child_id.
    members = union_all([children, parents])
    is_parent = isnull("child_id")
    flagged = lookup(
        members,
        large_keys.withColumn("is_large", lit(True)),
        group_keys,
        "left",
        spread_by="child_id",
    )
    child_ids = sort_array(collect_list("child_id")).alias("child_ids")

    # Nearly all lists fit in one page and need no distributed sort.
    single_pages = (
        flagged.filter(isnull("is_large"))
        .repartition(_choose_task_count(members), *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("child_id").alias("n_children"),
            bool_or(is_parent).alias("has_parent"),
            child_ids,
        )
        .filter("has_parent")
        .select(*group_keys, lit(0).alias("page_no"), "n_children", "child_ids")
    )
    large_groups = materialize(flagged.filter("is_large").drop("is_large"))
    large_parents = materialize_with_stats(
        large_groups.filter(is_parent).select(*group_keys)
    )
    matched_children = lookup(
        large_groups.filter(~is_parent),
        large_parents,
        group_keys,
        "semi",
        spread_by="child_id",
    )
    multi_pages = (
        with_running_sums(
            matched_children.withColumn("children", lit(1)),
            group_keys,
            ["child_id"],
            ["children"],
        )
        .withColumn("page_no", expr(f"int((running_children - 1) div {page_size})"))
        .repartition(_choose_task_count(large_groups), *group_keys, "page_no")
        .groupBy(*group_keys, "page_no")
        .agg(F.max("total_children").alias("n_children"), child_ids)
    )
    return single_pages.unionByName(multi_pages).withColumn(
        "relation", lit(list(relations))[col("relation")]
    )


def _choose_task_count(df: DataFrame) -> int:
    """Return the partition count to use before ``collect_list``, which holds all of a task's rows in memory."""
    return max(
        math.ceil(df.count() / MEMBERS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def audit_foreign_key(tracker: Tracker, foreign_key: ForeignKey) -> DataFrame:
    """Return one row with a foreign key's null, dangling and childless parent counts and its maximum fan-out."""
    child = foreign_key.child
    parent = foreign_key.parent
    references = tracker.table(child).select(
        col(foreign_key.column).alias("id"), lit(False).alias("exists")
    )
    parent_ids = tracker.table(parent).select(
        col(parent.key).alias("id"), lit(True).alias("exists")
    )
    n_children = col("children")
    parent_exists = col("exists")
    is_null = col("id").isNull()
    return (
        references.unionByName(parent_ids)
        .groupBy("id")
        .agg(
            count_if(~parent_exists).alias("children"),
            bool_or(parent_exists).alias("exists"),
        )
        .agg(
            lit(child.name).alias("child_table"),
            lit(foreign_key.column).alias("child_column"),
            lit(parent.name).alias("parent_table"),
            total(n_children).alias("n_rows"),
            total(when(is_null, n_children)).alias("n_null"),
            total(when(~is_null & ~parent_exists, n_children)).alias("n_dangling"),
            count_if(n_children == 0).alias("n_childless"),
            zeroifnull(F.max(when(parent_exists, n_children))).alias("max_children"),
        )
    )
