"""Detection of devices at the same site that alert in the same minutes.

A self-join of all devices within each minute would be quadratic during a site-wide alert storm.
Two optimizations avoid this while keeping the result exact:

* Prefix filtering. Two devices that share k minutes still share one after each excludes its
  k - 1 busiest minutes. This excludes a site's largest storms from the join. Each device has a
  bitmask of its storm minutes, so they still count for pairs matched on another minute.
* Edge pruning. Most edges are redundant for connected components. Devices with the same k successive
  alert minutes, or the same k busiest ones, form a clique, so each needs only one edge to the minimum
  device ID. These edges give initial groups at linear cost. Only minutes in which several groups
  alert can merge them, and a group's devices with the same set of such minutes need only one
  representative in the join. The largest group in each minute is not joined with itself.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.text import normalize_label
from gaugelake.operators.components import connected_components
from gaugelake.operators.history import alert_minutes
from gaugelake.operators.skew import TASK_ROWS, look_up
from gaugelake.sources.workspace import materialize

MIN_SHARED = 3
# A busy minute's self-join is split across tasks in tiles of about this many devices.
TILE_DEVICES = 256
# Number of a site's busiest minutes tracked as storms: one per bit of a long.
STORM_MINUTES = 64

_SITE_MINUTE = ["site", "window_start"]


def find_co_alerting_pairs(
    gold: DataFrame,
    devices: DataFrame,
    min_shared: int = MIN_SHARED,
    tile: int = TILE_DEVICES,
) -> DataFrame:
    """Return device pairs that share at least `min_shared` alert minutes, with their Jaccard index."""
    singleton_group_columns = {"group": F.col("device_id"), "is_insider": F.lit(False)}
    alerts = _rank_alert_minutes(_get_alerts_with_site(gold, devices), min_shared)
    return _sharing_pairs(
        _filter_join_candidates(alerts, min_shared).withColumns(
            singleton_group_columns
        ),
        min_shared,
        tile,
    )


def find_storm_groups(
    gold: DataFrame,
    devices: DataFrame,
    min_shared: int = MIN_SHARED,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Assign each co-alerting device to its connected component in the graph of co-alerting pairs."""
    alerts = _rank_alert_minutes(_get_alerts_with_site(gold, devices), min_shared)
    initial_groups = materialize(
        connected_components(_find_shared_minute_edges(alerts, min_shared), task_rows)
    )

    joinable = _filter_join_candidates(
        _rank_alert_minutes(
            _select_representative_alerts(alerts, initial_groups, min_shared),
            min_shared,
        ),
        min_shared,
    )
    largest_groups = (
        joinable.groupBy(*_SITE_MINUTE, "group")
        .count()
        .groupBy(*_SITE_MINUTE)
        .agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    )
    joinable = look_up(joinable, materialize(largest_groups), _SITE_MINUTE).withColumn(
        "is_insider", F.col("group") == F.col("largest")
    )
    cross_group_edges = _sharing_pairs(joinable, min_shared, TILE_DEVICES).select(
        "site", "device_a", "device_b"
    )

    edges = initial_groups.union(cross_group_edges).toDF("part", "node", "other")
    groups = materialize(connected_components(edges, task_rows)).toDF(
        "site", "device_id", "group_id"
    )
    group_sizes = materialize(
        groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    )
    return look_up(groups, group_sizes, ["group_id"]).select(
        "device_id", "group_id", "group_size", "site"
    )


def _select_representative_alerts(
    alerts: DataFrame, initial_groups: DataFrame, min_shared: int
) -> DataFrame:
    """Return alerts in minutes shared by multiple groups, keeping one device per `group` and minute set."""
    roots = initial_groups.select(F.col("node").alias("device_id"), "root")
    alerts_with_group = alerts.join(roots, "device_id", "left").withColumn(
        "group", F.coalesce("root", "device_id")
    )
    has_multiple_groups = (F.min("group") < F.max("group")).alias("is_mixed")
    multi_group_minutes = materialize(
        alerts_with_group.groupBy(*_SITE_MINUTE)
        .agg(has_multiple_groups)
        .filter("is_mixed")
    )
    return (
        look_up(alerts_with_group, multi_group_minutes, _SITE_MINUTE)
        .groupBy("site", "group", "device_id")
        .agg(F.sort_array(F.collect_list("window_start")).alias("minute_set"))
        .filter(F.size("minute_set") >= min_shared)
        .groupBy("site", "group", "minute_set")
        .agg(F.min("device_id").alias("device_id"))
        .select(
            "device_id", "site", F.explode("minute_set").alias("window_start"), "group"
        )
    )


def _find_shared_minute_edges(alerts: DataFrame, min_shared: int) -> DataFrame:
    """Return edges (`part`, `node`, `other`) between devices with the same successive or busiest alert minutes."""

    def collect_minute_set(order_by: str) -> Column:
        forward_window = (
            Window.partitionBy("device_id")
            .orderBy(order_by)
            .rowsBetween(0, min_shared - 1)
        )
        return F.sort_array(F.collect_list("window_start").over(forward_window))

    busiest_minutes = F.when(F.col("place") == 1, collect_minute_set("place"))
    minute_keys = [f"minute_{index}" for index in range(min_shared)]
    minute_columns = (
        F.col("minute_set")[index].alias(name) for index, name in enumerate(minute_keys)
    )
    minute_sets = (
        alerts.withColumns(
            {"in_a_row": collect_minute_set("window_start"), "busiest": busiest_minutes}
        )
        .select(
            "site",
            "device_id",
            F.explode(F.array("in_a_row", "busiest")).alias("minute_set"),
        )
        .filter(F.size("minute_set") == min_shared)
        .select("site", "device_id", *minute_columns)
    )
    representatives = (
        minute_sets.groupBy("site", *minute_keys)
        .agg(F.min("device_id").alias("leader"), F.max("device_id").alias("last"))
        .filter(F.col("leader") < F.col("last"))
    )
    edges = look_up(minute_sets, materialize(representatives), ["site", *minute_keys])
    return (
        edges.select("site", "device_id", "leader")
        .distinct()
        .toDF("part", "node", "other")
    )


def _get_alerts_with_site(gold: DataFrame, devices: DataFrame) -> DataFrame:
    sites = devices.select("device_id", normalize_label("site").alias("site")).dropna()
    return (
        alert_minutes(gold).join(sites, "device_id").select("device_id", *_SITE_MINUTE)
    )


def _rank_alert_minutes(alerts: DataFrame, min_shared: int) -> DataFrame:
    """Rank the shared alert minutes of each device that has at least `min_shared` alert minutes.

    `crowd` is the minute's device count, `minutes` is the device's alert minute count, and `place`
    ranks the device's minutes, busiest first. `storm` is the minute's bit flag, or 0 for a non-storm
    minute, and `storms` is the bitmask of all the device's storm minutes.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1: {min_shared}")
    alerts = materialize(alerts)
    rank = F.col("rank")
    site_window = Window.partitionBy("site").orderBy(F.desc("crowd"), "window_start")
    storm_bit = F.call_function("shiftleft", F.lit(1).cast("long"), rank - 1)
    ranked_minutes = materialize(
        alerts.groupBy(*_SITE_MINUTE)
        .agg(F.count("*").alias("crowd"))
        .withColumn("rank", F.row_number().over(site_window))
        .withColumn("storm", F.when(rank <= STORM_MINUTES, storm_bit).otherwise(0))
    )
    rank_window = Window.partitionBy("device_id").orderBy(rank)
    device_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return materialize(
        look_up(alerts, ranked_minutes, _SITE_MINUTE)
        .withColumn("place", F.row_number().over(rank_window))
        .withColumns(
            {
                "minutes": F.count("*").over(device_window),
                "storms": F.bit_or("storm").over(device_window),
            }
        )
        .filter((F.col("minutes") >= min_shared) & (F.col("crowd") > 1))
    )


def _filter_join_candidates(alerts: DataFrame, min_shared: int) -> DataFrame:
    return alerts.filter((F.col("place") >= min_shared) | (F.col("storm") == 0))


def _sharing_pairs(joinable: DataFrame, min_shared: int, tile: int) -> DataFrame:
    """Return the `find_co_alerting_pairs` rows for devices in different groups.

    Within a minute, all `is_insider` rows must belong to one group; they are not joined with each other.
    """
    device = F.struct("device_id", "group", "minutes", "storms")
    num_tiles = F.ceil(F.col("crowd") / tile)
    tiled_df = joinable.filter(~F.col("is_insider")).select(
        *_SITE_MINUTE,
        F.pmod(F.xxhash64("device_id"), num_tiles).alias("tile"),
        device.alias("one"),
        "storm",
    )
    replicated_df = joinable.select(
        *_SITE_MINUTE,
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile"),
        device.alias("another"),
        "is_insider",
    )
    id_columns = ("one.device_id", "another.device_id")
    shared_storms = F.bit_count(F.col("one.storms").bitwiseAND(F.col("another.storms")))
    intersection_size = F.count_if(F.col("storm") == 0) + F.max(shared_storms)
    union_size = (
        F.max(F.col("one.minutes") + F.col("another.minutes")) - intersection_size
    )
    # The join fans out, so set the partition count explicitly to stop AQE coalescing its small input.
    num_partitions = int(joinable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_df.repartition(num_partitions, *_SITE_MINUTE, "tile")
        .join(replicated_df, [*_SITE_MINUTE, "tile"])
        .filter(F.col("is_insider") | (F.col("one.group") < F.col("another.group")))
        .groupBy(
            F.least(*id_columns).alias("device_a"),
            F.greatest(*id_columns).alias("device_b"),
            "site",
        )
        .agg(
            intersection_size.alias("shared_minutes"),
            (intersection_size / union_size).alias("jaccard"),
        )
        .filter(F.col("shared_minutes") >= min_shared)
    )
