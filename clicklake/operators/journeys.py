"""What users do over time and across landing days: visits, open carts, return rates, products viewed together.

All of these read silver of every landing day together. Rows collapse by user before any window sees
them, so a user with very many events costs one row per half hour, moment or date there, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import FUNNEL_EVENT_TYPES, PURCHASE, UNKNOWN, is_type, landing_date, ratio_or_zero, revenue_sum, utc_date
from clicklake.operators import clean
from clicklake.operators.reports import FUNNEL_STAGES
from clicklake.schemas import LANDING_COLS, SILVER_SCHEMA

VISIT_GAP_MICROS = 30 * 60 * 1_000_000


def user_visits(silver: DataFrame) -> DataFrame:
    """Visits per user: a pause of more than 30 minutes starts a new one; midnight and addresses don't.

    Events within the same half hour of the clock are never more than 30 minutes apart, so they are
    summed first, and only these half hours are put in order. Rows without a readable time are left out.
    """
    micros = F.unix_micros("timestamp")
    slots = (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy("user_id", (micros - F.pmod(micros, F.lit(VISIT_GAP_MICROS))).alias("slot"))
        .agg(
            F.min("timestamp").alias("visit_start"),
            F.max("timestamp").alias("visit_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(is_type("page_view")).alias("page_views"),
            F.count_if(is_type(PURCHASE)).alias("purchases"),
            revenue_sum(F.when(is_type(PURCHASE), F.col("price"))).alias("revenue"),
        )
    )
    return joined_visits(slots.drop("slot"))


def joined_visits(parts: DataFrame) -> DataFrame:
    """Whole visits from parts of visits, which have the same columns and may overlap.

    Parts of one user that are at most 30 minutes apart belong to one visit.
    """
    in_order = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    end_so_far = F.max("visit_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("visit_start") - F.unix_micros(end_so_far)
    starts = parts.withColumn("starts", F.coalesce(pause > VISIT_GAP_MICROS, F.lit(True)).cast("int"))
    return (
        starts.withColumn("visit", F.sum("starts").over(in_order))
        .groupBy("user_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *[F.sum(c).alias(c) for c in ("events", "page_views", "purchases")],
            revenue_sum("revenue").alias("revenue"),
        )
        .drop("visit")
    )


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Products that a user put in the cart and didn't buy at that time or later.

    Returns the latest such time, how often the product was added since the last purchase, and its
    price then. Rows without a readable time or a known product are left out.
    """
    added = is_type("add_to_cart")
    moments = (
        silver.where((added | is_type(PURCHASE)) & F.col("timestamp").isNotNull() & (F.col("product_id") != UNKNOWN))
        .groupBy("user_id", "product_id", "timestamp")
        .agg(
            F.count_if(added).alias("adds"),
            F.max(F.when(added, F.col("price"))).alias("price"),
            F.count_if(is_type(PURCHASE)).alias("bought"),
        )
    )
    bought_at = F.max(F.when(F.col("bought") > 0, F.col("timestamp"))).over(Window.partitionBy("user_id", "product_id"))
    still_open = (F.col("adds") > 0) & (F.col("bought_at").isNull() | (F.col("timestamp") > F.col("bought_at")))
    return (
        moments.withColumn("bought_at", bought_at)
        .where(still_open)
        .groupBy("user_id", "product_id")
        .agg(F.max("timestamp").alias("last_added_at"), F.sum("adds").alias("adds"), F.max_by("price", "timestamp").alias("price"))
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Of the users first seen on a date, how many have events on each later date. Undated rows are left out."""
    active = silver.select("user_id", utc_date("timestamp").alias("date")).distinct().where(F.col("date").isNotNull())
    per_date = (
        active.withColumn("cohort_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("days_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user of a cohort is active on its first date, which therefore has the cohort's size.
    size = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return per_date.withColumn("cohort_users", size).select(
        "cohort_date", "days_since", "cohort_users", "active_users", ratio_or_zero("active_users", "cohort_users", 100.0).alias("retention_pct")
    )


def products_viewed_together(silver: DataFrame) -> DataFrame:
    """Pairs of products viewed in the same session, with the sessions that view both and each of them."""
    views = silver.where(is_type("page_view") & (F.col("product_id") != UNKNOWN)).select("session_id", "product_id").distinct()
    a, b = (views.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = a.join(b, "session_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
    per_product = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.toDF(f"product_{side}", f"sessions_{side}"), f"product_{side}")
    return pairs.select("product_a", "product_b", "sessions", "sessions_a", "sessions_b")


def late_arrival_profile(silver: DataFrame) -> DataFrame:
    """How many days after their event date a landing day's events arrived, with running coverage.

    ``covered_pct`` is the share of the day's dated events that arrived with this lag or less: reopening
    that many days for a restatement covers them. Events without a date are a group with NULL lag.
    """
    counts = (
        silver.groupBy(*LANDING_COLS, F.date_diff(landing_date(), utc_date("timestamp")).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    day = Window.partitionBy(*LANDING_COLS)
    dated = F.when(F.col("lag_days").isNotNull(), F.col("events"))
    covered = F.when(F.col("lag_days").isNotNull(), 100.0 * F.sum(dated).over(day.orderBy("lag_days")) / F.sum(dated).over(day))
    return counts.select(
        *LANDING_COLS, "lag_days", "events", ratio_or_zero(F.col("events"), F.sum("events").over(day), 100.0).alias("share_pct"), covered.alias("covered_pct")
    )


def deduplicate_events(silver: DataFrame) -> DataFrame:
    """Every event once, on its earliest landing day, with the number of its deliveries.

    Deliveries of an event are equal in all but their landing day. Events that share an id but differ
    in anything else all stay. Repeats are combined before the shuffle; the hour and session id
    follow from other columns, so they are computed after it.
    """
    derived = {"hour", "session_id", *LANDING_COLS}
    once = silver.groupBy(*[c for c in SILVER_SCHEMA.names if c not in derived]).agg(
        F.min(F.struct(*LANDING_COLS)).alias("landed"), F.count(F.lit(1)).alias("deliveries")
    )
    once = once.transform(clean.with_hour).transform(clean.with_session_id).select("*", "landed.*")
    return once.select(*SILVER_SCHEMA.names, "deliveries")


#: A user has this long to go from viewing to buying.
FUNNEL_LIMIT_MICROS = 24 * 3600 * 1_000_000


def ordered_funnel(silver: DataFrame) -> DataFrame:
    """Users per date who viewed a page and then took each further step of the funnel, in that order.

    The last step lies at most 24 hours after the page view; what happens in between doesn't matter. Taking each next
    step as early as possible reaches every step that can be reached. Each date of a user is put in order by itself,
    with what follows on the next, and equal moments count once, so a very busy user is dealt out over many groups.
    """
    types = [name for name, _ in FUNNEL_EVENT_TYPES]
    steps = silver.where(F.col("event_type").isin(types) & F.col("timestamp").isNotNull())
    steps = steps.select("user_id", utc_date("timestamp").alias("date"), (F.array_position(F.lit(types), F.col("event_type"))).alias("step"), F.unix_micros("timestamp").alias("at")).distinct()
    dates = F.when(F.col("step") == 1, F.array("date")).otherwise(F.array("date", F.date_sub("date", 1)))
    steps = steps.withColumn("date", F.explode(dates))
    # When each later step is reached from here: first from the step before the last, then from the one before it, and so on.
    # An earlier event of a step never reaches the next ones later. Going back in time, each moment adds to the result so
    # far; a frame that reaches to the last event would be read anew for each.
    onwards = Window.partitionBy("user_id", "date").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = len(types)
    steps = steps.withColumns({f"at_{i}": F.when(F.col("step") == i, F.col("at")) for i in range(2, last + 1)})
    for step in range(last, 1, -1):
        soonest = {f"at_{i}": F.min(F.when(F.col("step") == step, F.col(f"at_{i}"))).over(onwards) for i in range(step, last + 1)}
        steps = steps.withColumns({name: F.when(F.col("step") < step, at).otherwise(F.col(name)) for name, at in soonest.items()})
    in_time = sum((F.when(F.col(f"at_{i}") - F.col("at") <= FUNNEL_LIMIT_MICROS, 1).otherwise(0) for i in range(2, last + 1)), F.lit(1))
    reached = steps.where("step = 1").groupBy("user_id", "date").agg(F.max(in_time).alias("reached"))
    counts = reached.groupBy("date").agg(*[F.count_if(F.col("reached") >= i).alias(f"n{i}") for i in range(1, len(types) + 1)])
    stages = [F.struct(F.lit(i).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"n{i}").alias("users")) for i, name, _ in FUNNEL_STAGES]
    each = counts.select("date", "n1", F.explode(F.array(*stages)).alias("s"))
    return each.select("date", "s.stage_order", "s.stage", "s.users", ratio_or_zero("s.users", "n1", 100.0).alias("pct_of_initial"))


def last_view_before_purchase(silver: DataFrame) -> DataFrame:
    """Every purchase with the buyer's last view of the product, at the same time or earlier.

    Views and purchases of a user and product are put in one order, and each purchase takes the view last seen, so
    none is compared with all others. A purchase without a time or a known product has no view.
    """
    purchase = ["event_id", "user_id", "product_id", "price", "device", F.col("timestamp").alias("purchased_at")]
    bought = silver.where(is_type(PURCHASE)).select(*purchase)
    known = F.col("purchased_at").isNotNull() & (F.col("product_id") != UNKNOWN)
    views = (
        silver.where(is_type("page_view") & F.col("timestamp").isNotNull() & (F.col("product_id") != UNKNOWN))
        .groupBy("user_id", "product_id", F.col("timestamp").alias("at"))
        .agg(F.min("device").alias("view_device"))
        .select("user_id", "product_id", "at", F.struct(F.col("at").alias("viewed_at"), "view_device").alias("view"))
    )
    both = bought.where(known).withColumn("at", F.col("purchased_at")).withColumn("is_purchase", F.lit(True)).unionByName(views, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "product_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    traced = both.withColumn("view", F.max("view").over(so_far)).where("is_purchase")
    columns = ["event_id", "user_id", "product_id", "price", "device", "purchased_at"]
    found = traced.select(*columns, "view.viewed_at", "view.view_device")
    rest = bought.where(~F.coalesce(known, F.lit(False)))
    return found.unionByName(rest, allowMissingColumns=True)
