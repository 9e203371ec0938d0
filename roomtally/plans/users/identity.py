"""Identity resolution: group the user ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions.labels import has_roomcode
from roomtally.functions.measures import row_count
from roomtally.operators.components import connected_components
from roomtally.operators.groups import join_totals


def linked_ids(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each user id with its ``person_id`` (the lowest linked id) and linked id count.

    Ids are linked, transitively, if they appear on the same room in any export. The guest id
    and empty ids do not identify a person, so they are excluded.
    """
    room_users = (
        raw.select("roomcode", "userid")
        .union(updates.select("roomcode", "userid"))
        .filter(~F.col("userid").isin("", schema.GUEST))
    )
    # An edge from each id to the room's lowest id connects them without generating all pairs.
    distinct_room_users = room_users.filter(has_roomcode()).distinct()
    shared_rooms = (
        distinct_room_users.groupBy("roomcode")
        .agg(F.min("userid").alias("lowest"), row_count().alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = join_totals(distinct_room_users, shared_rooms, ["roomcode"]).select(
        "userid", "lowest"
    )
    components = connected_components(edges).toDF("userid", "person_id")

    component_sizes = components.groupBy("person_id").agg(
        (row_count() + 1).alias("linked_ids")
    )
    linked_users = join_totals(components, component_sizes, ["person_id"]).unionByName(
        component_sizes.withColumn("userid", F.col("person_id"))
    )
    return (
        room_users.select("userid")
        .distinct()
        .join(linked_users, "userid", "left")
        .withColumn("person_id", F.coalesce("person_id", "userid"))
        .fillna(1, "linked_ids")
    )
