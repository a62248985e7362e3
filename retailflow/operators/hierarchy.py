"""Walking parent links to the top of a hierarchy.

Pointer jumping: every node keeps a pointer and the number of parent steps
it stands for. Each round replaces a node's pointer by its pointer's pointer
(one join of the unfinished nodes with the node table), doubling the
distance covered, so a chain of any length finishes in O(log depth) rounds.
A node is finished when its pointer reaches a root. Because chain distances
are contiguous, a round that finishes no new node means the rest never
will: they sit on, or lead into, a parent cycle and have no top-level parent.

The node table is checkpointed every round (to ``spark.checkpoint.dir``) so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_root


def ultimate_parents(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Top-level ancestor of every node that has one.

    ``nodes`` holds one row per node id. A node whose parent is NULL or not a
    node id is a root (its own ultimate parent at depth 0). Output columns:
    ``id``, ``ultimate_parent_id``, ``depth`` (parent steps to it). Nodes on or
    below a cycle are left out.
    """
    checkpoint_root(nodes.sparkSession)
    base = (
        nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
        .filter(F.col("id").isNotNull())
        .dropDuplicates(["id"])
    )
    known = base.select(F.col("id").alias("parent"), F.lit(True).alias("__known"))
    linked = base.join(known, "parent", "left")
    is_root = F.col("parent").isNull() | F.col("__known").isNull()
    flagged = linked.select("id", "parent", is_root.alias("is_root"))
    roots = flagged.filter("is_root").select(F.col("id").alias("__root_id"), F.lit(True).alias("__parent_is_root"))
    # Invariant kept by every round: done <=> ptr is a root.
    state = flagged.join(roots, flagged["parent"] == roots["__root_id"], "left").select(
        "id",
        F.when(F.col("is_root"), F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(F.col("is_root"), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        (F.col("is_root") | F.coalesce(F.col("__parent_is_root"), F.lit(False))).alias("done"),
    ).checkpoint()
    done_before = state.filter("done").count()
    while True:
        lookup = state.select(
            F.col("id").alias("__t_id"), F.col("ptr").alias("__t_ptr"),
            F.col("dist").alias("__t_dist"), F.col("done").alias("__t_done"),
        )
        active = state.filter(~F.col("done"))
        stepped = active.join(lookup, active["ptr"] == lookup["__t_id"], "left").select(
            "id",
            F.col("__t_ptr").alias("ptr"),
            (F.col("dist") + F.col("__t_dist")).alias("dist"),
            F.coalesce(F.col("__t_done"), F.lit(False)).alias("done"),
        )
        state = state.filter("done").unionByName(stepped).checkpoint()
        done_now = state.filter("done").count()
        if done_now == done_before:
            break
        done_before = done_now
    return state.filter("done").select(
        "id", F.col("ptr").alias("ultimate_parent_id"), F.col("dist").cast("int").alias("depth")
    )
