"""Session cache storage. Records are bucketed by key and their count is stored separately, so lookups read few files."""

from pyspark.sql import Column, DataFrame

from cartlake.operators.caches import build_session_records
from cartlake.plans.lineage import materialize
from cartlake.sources.store import Replace

SESSION_CACHE = "cache/sessions"
SESSION_CACHE_SIZE = "cache/session_count"


def build_session_cache_changes(
    sessions_df: DataFrame, now: Column
) -> dict[str, Replace]:
    """Build the changes that overwrite the cache with records for the given sessions."""
    records_df = materialize(build_session_records(sessions_df, now))
    count_df = records_df.groupBy().count()
    return {
        SESSION_CACHE: Replace(records_df, bucket_by="cache_key"),
        SESSION_CACHE_SIZE: Replace(count_df),
    }
