"""Groups of any size cut into cells in which every pair of a group's members meets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace

#: Usual members of a block while a group has fewer than BLOCKS blocks; beyond that blocks grow, to MOST_ROWS.
FEW_ROWS = 128
BLOCKS = 64
MOST_ROWS = 2048
MOST_BYTES = 8 << 20


def meeting_cells(work: Workspace, members: DataFrame, few_rows: int = FEW_ROWS) -> DataFrame:
    """(id, cell, block, within) rows of ``members`` (group, id, size in bytes); groups of one are left out.

    A group is dealt into blocks by the id's hash, and each pair of blocks makes a cell.
    So no cell outgrows a task, however many members one group has. Two members of one
    block also meet in that block's cells with other blocks; ``within`` marks the one cell
    of a block alone. Larger blocks (``few_rows``) copy members less often and suit cheap comparisons.
    """
    members = work.stage(members)
    blocks = F.greatest(
        F.least(F.ceil(F.count("*") / few_rows), F.lit(BLOCKS)),
        F.ceil(F.count("*") / MOST_ROWS),
        F.ceil(F.sum("size") / MOST_BYTES),
    )
    groups = work.stage(members.groupBy("group").agg(blocks.cast("int").alias("blocks"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    own = F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks").cast("long"))
    return (
        members.join(groups, "group")
        .select("group", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "id",
            F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            F.col("own").cast("int").alias("block"),
            (F.col("own") == F.col("other")).alias("within"),
        )
    )
