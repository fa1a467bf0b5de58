"""Algorithms on the bipartite graph of users and the devices they have used.

``links`` must be distinct, materialized pairs of non-null ``user_id`` and ``device_id``. Users are
never joined pairwise, so a device with a million users needs only a million rows. Intermediate
results are checkpointed to shared storage, which keeps query plans short and limits recomputation
after an executor failure to the work since the last checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit

from fraudsieve.operators.components import MAX_EDGES_PER_TASK, connected_components
from fraudsieve.operators.joins import Lookup, find_hot_keys, lookup_join, salted_join
from fraudsieve.sources.workspace import materialize, stage

_PROPAGATION_CHECKPOINT_INTERVAL = 5


def get_shared_device_links(links: DataFrame) -> DataFrame:
    """Return links to multi-user devices, with each device's minimum user ID as ``first_user``.

    Most devices have only one user, so this is a small subgraph.
    """
    shared_devices = (
        links.groupBy("device_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users") > 1)
        .drop("users")
    )
    return lookup_join(links, shared_devices, "device_id", spread_by="user_id")


def find_user_components(
    links: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> Lookup:
    """Return ``user_id, component`` for users who share a device.

    A component's ID is the user ID of an arbitrary member.
    """
    star_edges = get_shared_device_links(links).select(
        col("user_id").alias("node"), col("first_user").alias("neighbour")
    )
    components = connected_components(star_edges, task_links)
    return components.part(components.rows.toDF("user_id", "component"))


def propagate_risk(
    links: DataFrame, own_rates: DataFrame, num_iterations: int
) -> DataFrame:
    """Propagate risk for ``num_iterations``; return ``user_id, risk`` for users who share a device.

    Risk is initialised to each user's ``own_rate``. Each iteration sets a device's risk to the mean
    risk of its users, then a user's risk to half their own rate plus half their mean device risk.
    """
    shared_links = materialize(get_shared_device_links(links).drop("first_user"))
    users = (
        links.groupBy("user_id")
        .agg(count("*").alias("devices"))
        .join(shared_links.select("user_id").distinct(), "user_id")
        .join(own_rates.select("user_id", "own_rate"), "user_id")
    )
    # A user's unshared devices all have that user's risk, so collapse them into one weighted hub.
    unshared_edges = users.join(
        shared_links.groupBy("user_id").count(), "user_id"
    ).select(
        "user_id",
        concat(lit("user:"), "user_id").alias("hub"),
        (col("devices") - col("count")).alias("weight"),
    )
    shared_edges = shared_links.select(
        "user_id",
        concat(lit("device:"), "device_id").alias("hub"),
        lit(1).alias("weight"),
    )
    edges = stage(
        lookup_join(shared_edges.unionByName(unshared_edges), users, "user_id", "hub")
    )
    hot_users = find_hot_keys(edges, "user_id")
    hot_hubs = find_hot_keys(edges, "hub")

    mean_device_risk = F.sum(col("weight") * col("hub_risk")) / F.sum("weight")
    user_risks = edges.groupBy("user_id").agg(F.max("own_rate").alias("risk"))
    for iteration in range(1, num_iterations + 1):
        by_hub = salted_join(edges, user_risks, "user_id", "hub", hot_users).groupBy(
            "hub"
        )
        hub_risks = by_hub.agg(avg("risk").alias("hub_risk"))
        by_user = salted_join(edges, hub_risks, "hub", "user_id", hot_hubs).groupBy(
            "user_id"
        )
        user_risks = by_user.agg(
            ((F.max("own_rate") + mean_device_risk) / 2).alias("risk")
        )
        if iteration % _PROPAGATION_CHECKPOINT_INTERVAL == 0:
            user_risks = stage(user_risks)
    return user_risks
