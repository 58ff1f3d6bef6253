"""Joins to a table of groups, some of which may match a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is common if it matches more than one row in so many; so there are at most as many common groups.
COMMON_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, on: Sequence[str], matches: str, total: int) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which is unique on the columns ``on``.

    ``matches`` is a column of ``groups`` with the number of rows that a group
    matches, and ``total`` their sum.  Common groups go to every task, so their
    rows stay where they are; the rest is left to an ordinary join.
    """
    common = F.col(matches) * COMMON_SHARE > total
    often, rest = groups.filter(common), groups.filter(~common)
    if not often.limit(1).count():
        return rows.join(groups, list(on))
    return rows.join(F.broadcast(often), list(on)).unionByName(rows.join(rest, list(on)))
