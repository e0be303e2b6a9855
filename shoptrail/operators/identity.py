"""Identity stitching: resolve client ids linked by events, directly or transitively, to one person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode

from shoptrail.functions.events import CLIENT_COLUMN
from shoptrail.operators.components import connected_components
from shoptrail.operators.keys import join_lookup


def linked_persons(events: DataFrame) -> DataFrame:
    """Map each linked client id to its `person_id` (the person's smallest id) and `person_size` (its id count)."""
    pairs = events.select(col("client_id").alias("a"), col("clientid").alias("b"))
    components = connected_components(pairs.filter((col("a") != "") & (col("b") != "")))
    persons = components.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("person_size")
    )
    return join_lookup(components, persons, ["component"]).select(
        col("node").alias(CLIENT_COLUMN), "person_id", "person_size"
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Map every non-empty id in either id column to its person. An unlinked id is treated as its own person."""
    ids = events.select(
        explode(array("client_id", "clientid")).alias(CLIENT_COLUMN)
    ).filter(col(CLIENT_COLUMN) != "")
    return (
        ids.distinct()
        .join(linked_persons(events), CLIENT_COLUMN, "left")
        .withColumn("person_id", coalesce("person_id", CLIENT_COLUMN))
        .fillna(1, ["person_size"])
    )
