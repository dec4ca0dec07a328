"""Cache miss detection for a read-through cache whose TTL is not refreshed by hits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.sequences import add_prefix_min
from cartlake.plans.shapes import union_all

_ACCESS_KEY = ["key", "turn"]


def find_cache_loads(accesses: DataFrame) -> DataFrame:
    """Given accesses (key, turn, time, dead_at, is_sure), return the (key, turn) of those that trigger a cache load.

    A key's accesses are ordered by their unique `turn`, regardless of `time`. A loaded entry expires at the loading
    access's `dead_at`, and the next access at or after that time reloads it. `is_sure` must be true for each key's
    first access and may be true for any other known load; the more loads it marks, the fewer iterations are needed.

    Each load determines the next, so pointer jumping is used to avoid scanning a key's accesses in a single task.
    Every access points to the one that would load after it, and each iteration doubles the distance the pointers span.
    """
    expirations = accesses.selectExpr(*_ACCESS_KEY, "dead_at AS time")
    timeline = union_all(
        [expirations, accesses.selectExpr("key", "time", "turn AS candidate")]
    )
    latest_first = [desc("time"), desc_nulls_last("candidate"), "turn"]
    pointers = add_prefix_min(
        timeline, ["key"], latest_first, "candidate", "next"
    ).dropna(subset=["turn", "next"])
    loads = materialize(accesses.filter("is_sure").select(*_ACCESS_KEY))
    pointers = pointers.join(
        loads.toDF("key", "next"), ["key", "next"], "left_anti"
    ).select(*_ACCESS_KEY, "next")
    while True:
        pointers = materialize(pointers)
        new_loads, new_load_count = materialize_counting(
            pointers.join(loads, _ACCESS_KEY).selectExpr("key", "next AS turn")
        )
        if not new_load_count:
            return loads
        loads = loads.union(new_loads)
        # Prune accesses with no incoming pointer: they cannot be loads unless already identified as such.
        candidates = loads.union(pointers.select("key", "next")).distinct()
        two_hop_pointers = pointers.join(candidates, _ACCESS_KEY, "left_semi").join(
            pointers.toDF("key", "next", "beyond"), ["key", "next"]
        )
        pointers = two_hop_pointers.selectExpr(*_ACCESS_KEY, "beyond AS next")
