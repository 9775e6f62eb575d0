"""Per-user state over time: latest profile, version history, profiles as of a message, retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehour.functions.hashing import hash_key
from lakehour.profile import ATTRIBUTES, HOUR_COLUMNS, MESSAGE_KEY
from lakehour.sources.workspace import checkpoint_root

_ORDER = ["kafka_timestamp", "kafka_partition", "kafka_offset"]


def current_user_profile(silver: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Latest attributes of every non-NULL uuid and the number of distinct tuples seen.

    The latest row has the greatest (kafka_timestamp, kafka_partition, kafka_offset). Rows are
    first reduced per (uuid, tuple), so a user sending a large share of all messages is
    collapsed inside each task before the shuffle on uuid.
    """
    rows = silver.filter(F.col("uuid").isNotNull())
    per_tuple = rows.groupBy("uuid", *attributes).agg(
        F.max(F.struct(*_ORDER)).alias("_last")
    )
    out = per_tuple.groupBy("uuid").agg(
        F.max_by(F.struct(*attributes), F.col("_last")).alias("_v"),
        F.max("_last").alias("_last"),
        F.count(F.lit(1)).alias("versions_seen"),
    )
    return out.select(
        "uuid", *[F.col(f"_v.{a}").alias(a) for a in attributes],
        F.col("_last.kafka_timestamp").alias("kafka_timestamp"), "versions_seen",
    )


def user_profile_history(silver: DataFrame, attributes: Sequence[str] = ATTRIBUTES,
                         partitions: int | None = None) -> DataFrame:
    """Effective-dated versions per user: runs of consecutive messages with the same tuple.

    Each non-NULL uuid's distinct messages are ordered by (kafka_timestamp, kafka_partition,
    kafka_offset). A change of the attribute tuple (NULL equal to NULL) starts a version, so a
    return to an earlier tuple starts a new one; ``valid_to`` is the next version's
    ``valid_from``.

    No window is partitioned by user. Messages are range-partitioned and sorted globally by
    (uuid, order) and checkpointed, so a user holding a large share of all messages spans many
    partitions. Neighbours are compared inside each sorted partition; each partition's first
    and last rows are stitched to their neighbours through one summary row per partition, and
    version numbers come from a prefix sum of version starts. ``partitions`` fixes the number
    of sorted partitions; by default Spark sizes them.
    """
    spark = silver.sparkSession
    checkpoint_root(spark)
    order = ["uuid", *_ORDER]
    msgs = (silver.filter(F.col("uuid").isNotNull())
            .dropDuplicates(["uuid", *MESSAGE_KEY])
            .select(*order, F.struct(*attributes).alias("_t")))
    if partitions:
        msgs = msgs.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    else:
        msgs = msgs.orderBy(*order)
    rows = (msgs.withColumn("_pid", F.spark_partition_id())
            .withColumn("_idx", F.monotonically_increasing_id()
                        - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
            .checkpoint(eager=True))

    w = Window.partitionBy("_pid").orderBy("_idx")
    by_pid = Window.orderBy("_pid")
    before = by_pid.rowsBetween(Window.unboundedPreceding, -1)
    after = by_pid.rowsBetween(1, Window.unboundedFollowing)

    # Each partition's last row, carried into the first row of the next partition.
    tails = rows.groupBy("_pid").agg(F.max_by(F.struct("uuid", "_t"), "_idx").alias("_tail"))
    tails = tails.select("_pid", F.lag("_tail").over(by_pid).alias("_carry"))
    rows = rows.join(F.broadcast(tails), "_pid").withColumns({
        "_lag_u": F.lag("uuid").over(w), "_lag_t": F.lag("_t").over(w),
    })
    first_in_pid = F.col("_lag_u").isNull()
    prev_u = F.when(first_in_pid, F.col("_carry.uuid")).otherwise(F.col("_lag_u"))
    prev_t = F.when(first_in_pid, F.col("_carry._t")).otherwise(F.col("_lag_t"))
    user_start = prev_u.isNull() | (prev_u != F.col("uuid"))
    rows = rows.withColumns({
        "_us": user_start,
        "_st": (user_start | ~F.col("_t").eqNullSafe(prev_t)).cast("int"),
    })

    # Global count of version starts up to each row, and its value at the user's first row.
    rows = rows.withColumn("_cs", F.sum("_st").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_pid = rows.groupBy("_pid").agg(
        F.sum("_st").alias("_n"),
        F.max(F.when(F.col("_us"), F.col("_cs"))).alias("_last_us_local"),
    )
    per_pid = per_pid.select(
        "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"),
        "_n", "_last_us_local",
    )
    per_pid = per_pid.select(
        "_pid", "_base",
        F.last(F.col("_base") + F.col("_last_us_local"), ignorenulls=True).over(before)
        .alias("_carry_us"),
    )
    rows = rows.join(F.broadcast(per_pid), "_pid")
    total = F.col("_base") + F.col("_cs")
    rows = rows.withColumn("_S", total)
    local_us = F.last(F.when(F.col("_us"), F.col("_S")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_S0", F.coalesce(local_us, F.col("_carry_us")))

    # The next version start after each row: later in the partition, else in a later one.
    start_mark = F.when(F.col("_st") == 1, F.struct("uuid", "kafka_timestamp"))
    later = Window.partitionBy("_pid").orderBy(F.col("_idx").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.filter(F.col("_st") == 1).withColumn(
        "_next_local", F.last(start_mark, ignorenulls=True).over(later))
    heads = rows.filter(F.col("_st") == 1).groupBy("_pid").agg(
        F.min_by(F.struct("uuid", "kafka_timestamp"), "_idx").alias("_head"))
    heads = heads.select("_pid", F.first("_head", ignorenulls=True).over(after).alias("_next_pid"))
    starts = starts.join(F.broadcast(heads), "_pid", "left")
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_pid"))
    return starts.select(
        "uuid",
        (F.col("_S") - F.col("_S0") + 1).cast("int").alias("version"),
        *[F.col(f"_t.{a}").alias(a) for a in attributes],
        F.col("kafka_timestamp").alias("valid_from"),
        F.when(nxt["uuid"] == F.col("uuid"), nxt["kafka_timestamp"]).alias("valid_to"),
    )


def profile_as_of(silver: DataFrame, satellite: DataFrame,
                  attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Each silver row with the satellite version its user had when the message was produced.

    That is the version with the latest ``load_dts`` up to ``kafka_timestamp``; of several stored by
    one load, the one with the smallest hashdiff. Rows without a uuid, or whose user the vault did not
    hold yet, keep NULLs.

    A user has at most one such version per load, so versions travel as one short sorted array per
    user, and messages are neither sorted by time nor grouped; the join of a user with a large share
    of all messages can be split.
    """
    versions = (
        satellite.where("user_hk is not null").groupBy("user_hk", "load_dts")
        .agg(F.min(F.struct("hashdiff", *attributes)).alias("_v"))
        .groupBy("user_hk").agg(F.sort_array(F.collect_list(F.struct("load_dts", "_v"))).alias("_versions"))
    )
    rows = silver.select(*HOUR_COLUMNS, *MESSAGE_KEY, "uuid", "kafka_timestamp", hash_key("uuid").alias("user_hk"))
    joined = rows.join(versions, "user_hk", "left")
    earlier = F.filter("_versions", lambda v: v["load_dts"] <= F.col("kafka_timestamp"))
    return joined.withColumn("_last", F.try_element_at(earlier, F.lit(-1))).select(
        *HOUR_COLUMNS, *MESSAGE_KEY, "uuid", "kafka_timestamp", "_last.load_dts", "_last._v.hashdiff",
        *[F.col(f"_last._v.{a}").alias(a) for a in attributes])


def user_retention(silver: DataFrame) -> DataFrame:
    """How many users first seen on a day have a message a number of days later, in UTC days.

    Rows are reduced to distinct days per user first, so a busy user costs no more than others.
    """
    # Microseconds since 1970 give the UTC day whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("kafka_timestamp") / 86_400_000_000).cast("int"))
    days = silver.where("uuid is not null").select("uuid", day.alias("day")).distinct()
    users = days.groupBy("uuid").agg(F.min("day").alias("cohort_day"), F.collect_set("day").alias("days"))
    visits = users.select("cohort_day", F.explode("days").alias("day"))
    later = F.date_diff("day", "cohort_day").alias("days_later")
    counts = visits.groupBy("cohort_day", later).agg(F.count(F.lit(1)).alias("users"))
    sizes = counts.where("days_later = 0").select("cohort_day", F.col("users").alias("cohort_users"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "days_later", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("share"))
