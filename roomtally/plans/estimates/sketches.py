"""Bounded-memory estimates of distinct users, frequent users and response time percentiles.

Each row is added to only one sketch. Coarser aggregates are computed by merging sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count
from roomtally.operators.frequent import SALT_COLUMN, find_frequent_values, with_salt
from roomtally.rooms import agent_rooms, chats, filter_not_null, user_chats

# HyperLogLog with 2**14 registers: at most 16 kB, and a standard error of 0.8%.
USER_SKETCH_BITS = 14

# A KLL sketch with this k retains about 12,000 values and has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

TIME_GRAINS = ("week", "month", "quarter", "year")


def unique_users(rooms: DataFrame) -> DataFrame:
    """Count chats and estimate distinct users per client and month; null keys mark cube totals."""
    return (
        chats(rooms)
        .groupBy("clientid", "month")
        .agg(row_count().alias("chats"), _user_sketch())
        .cube("clientid", "month")
        .agg(F.sum("chats").alias("chats"), _estimated_users())
    )


def daily_user_summaries(rooms: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``users`` per client and ``day``."""
    return user_chats(rooms).groupBy("clientid", "day").agg(_user_sketch())


def users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each client's distinct users by week, month, quarter and year from daily sketches."""
    return (
        daily_sketches.withColumn("grain", F.explode(F.lit(list(TIME_GRAINS))))
        .groupBy("clientid", "grain", F.expr("trunc(day, grain)").alias("period_start"))
        .agg(row_count().alias("active_days"), _estimated_users())
    )


def response_percentiles(rooms: DataFrame) -> DataFrame:
    """Estimate first response time percentiles per client and channel, per client and overall."""
    rollup_level = F.element_at(
        F.lit(["channel", "client", "total"]), F.bit_count(F.grouping_id()) + 1
    )
    merged_sketch = F.kll_merge_agg_bigint("waits", QUANTILE_SKETCH_SIZE)
    return (
        with_salt(filter_not_null(agent_rooms(rooms), "first_response_sec"))
        .groupBy("clientid", "chatchannel", SALT_COLUMN)
        .agg(
            F.kll_sketch_agg_bigint("first_response_sec", QUANTILE_SKETCH_SIZE).alias(
                "waits"
            )
        )
        .rollup("clientid", "chatchannel")
        .agg(rollup_level.alias("level"), merged_sketch.alias("waits"))
        .select(
            "level",
            "clientid",
            "chatchannel",
            F.kll_sketch_get_n_bigint("waits").alias("value_count"),
            *(
                F.kll_sketch_get_quantile_bigint("waits", F.lit(rank))
                .cast("double")
                .alias(name)
                for name, rank in QUANTILES.items()
            ),
        )
    )


def frequent_users(rooms: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find user IDs in at least ``1 / support_denominator`` of the rows with a non-null user ID."""
    return find_frequent_values(rooms, "userid", support_denominator)


def _user_sketch() -> Column:
    # Hash the IDs first: the sketch ignores empty strings, which are valid user IDs.
    user_hash = F.when(F.col("userid").isNotNull(), F.xxhash64("userid"))
    return F.hll_sketch_agg(user_hash, USER_SKETCH_BITS).alias("users")


def _estimated_users() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users")
