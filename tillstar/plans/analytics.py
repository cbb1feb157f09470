"""Analytics over the retail star schema beyond the nine core reports.

Conventions shared by every function here:

* revenue is ``product_quantity * product_price`` summed exactly in decimal;
  money is rounded half away from zero to 2 places only after summing;
* orders pair with every dimension row of equal key, so orphans drop out and
  repeated dimension rows multiply (unless a function says it left-joins);
* small dimensions (stores, products) reach the fact through Spark's
  size-checked broadcast; large ones (users, cards, date events) are reached
  after pre-aggregating the fact to the join key where the answer allows, so a
  hot key is collapsed map-side before any exchange;
* order-dependent steps over many rows use the range-partitioned operators of
  ``tillstar.operators.sequence`` instead of single-partition windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillstar.functions.money import line_revenue, round_money, rounded_ratio, share_pct
from tillstar.functions.text import WEB_STORE_CODE, sales_channel
from tillstar.functions.weights import weight_to_kg_extended
from tillstar.operators.joins import (
    join_orders_dates, join_orders_products_stores, priced_orders, with_sale_time,
)
from tillstar.operators.measures import top_k, with_global, with_share_of_total
from tillstar.operators.sequence import global_rank, max_before, next_within, rank_by_counts



def _revenue_sum(alias: str = "revenue") -> Column:
    return F.sum("revenue").alias(alias)


def _lines() -> Column:
    return F.count(F.lit(1)).alias("order_lines")


def _units() -> Column:
    return F.sum("product_quantity").cast("bigint").alias("units")


def _dated(orders: DataFrame, dates: DataFrame, how: str = "inner") -> DataFrame:
    return with_sale_time(join_orders_dates(orders, dates, how))


# ------------------------------------------------------------ store revenue
def store_revenue(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Unrounded revenue, lines and units per store code, with store attributes."""
    joined = join_orders_products_stores(orders, products, stores,
                                         ("store_type", "country_code"))
    return joined.groupBy("store_code").agg(
        F.first("store_type").alias("store_type"), F.first("country_code").alias("country_code"),
        _lines(), _units(), _revenue_sum())


def revenue_by_store(orders, products, stores) -> DataFrame:
    """Revenue, order lines and units per store."""
    return store_revenue(orders, products, stores).select(
        "store_code", "store_type", "country_code", "order_lines", "units",
        round_money(F.col("revenue")).alias("total_sales"))


def revenue_per_staff_member(orders, products, stores,
                             web_code: str = WEB_STORE_CODE) -> DataFrame:
    """Revenue per staff member for each physical store with positive staff."""
    staffed = stores.filter((F.col("staff_numbers") > 0) & (F.col("store_code") != web_code))
    per_store = (join_orders_products_stores(orders, products, staffed, ("staff_numbers",))
                 .groupBy("store_code")
                 .agg(F.max("staff_numbers").alias("staff_numbers"), _revenue_sum()))
    return per_store.select(
        "store_code", "staff_numbers", round_money(F.col("revenue")).alias("total_sales"),
        rounded_ratio("revenue", F.col("staff_numbers").cast("decimal(10,0)")).alias("sales_per_staff"))


def revenue_rollup_country_store_type(orders, products, stores) -> DataFrame:
    """Revenue by country and store type, with country subtotals and a grand total.

    The fact is aggregated to (country, store type) first; the rollup then runs
    over that handful of rows instead of tripling the fact.
    """
    base = (join_orders_products_stores(orders, products, stores)
            .groupBy("country_code", "store_type").agg(_revenue_sum()))
    rolled = base.rollup("country_code", "store_type").agg(
        F.sum("revenue").alias("revenue"),
        F.grouping("country_code").alias("g_country"), F.grouping("store_type").alias("g_type"))
    return rolled.select(
        "country_code", "store_type",
        ((F.col("g_type") == 1) & (F.col("g_country") == 0)).alias("is_country_total"),
        (F.col("g_country") == 1).alias("is_grand_total"),
        round_money(F.col("revenue")).alias("total_sales"))


def store_rank_in_country(orders, products, stores) -> DataFrame:
    """Dense rank of each store by revenue within its country (one row per store)."""
    per_store = store_revenue(orders, products, stores).filter(F.col("country_code").isNotNull())
    w = Window.partitionBy("country_code").orderBy(F.desc("revenue"))
    return per_store.select(
        "store_code", "country_code", round_money(F.col("revenue")).alias("total_sales"),
        F.dense_rank().over(w).cast("int").alias("sales_rank"))


def revenue_by_continent(orders, products, stores) -> DataFrame:
    """Revenue and order lines per (repaired) store continent."""
    return (join_orders_products_stores(orders, products, stores, ("continent",))
            .groupBy("continent").agg(_lines(), _revenue_sum())
            .select("continent", "order_lines", round_money(F.col("revenue")).alias("total_sales")))


def monthly_store_type_revenue(orders, products, stores, dates) -> DataFrame:
    """Unrounded revenue per (year, month, store type)."""
    joined = join_orders_dates(join_orders_products_stores(orders, products, stores,
                                                           ("store_type",)), dates)
    return joined.groupBy("year", "month", "store_type").agg(_revenue_sum())


def monthly_revenue_by_store_type(orders, products, stores, dates) -> DataFrame:
    """Revenue per year, month and store type."""
    return monthly_store_type_revenue(orders, products, stores, dates).select(
        "year", "month", "store_type", round_money(F.col("revenue")).alias("total_sales"))


def store_type_revenue_trend(orders, products, stores, dates) -> DataFrame:
    """Least-squares slope of monthly revenue per store type (months with revenue only)."""
    monthly = monthly_store_type_revenue(orders, products, stores, dates).select(
        "store_type", (F.col("year") * 12 + F.col("month")).cast("double").alias("x"),
        F.col("revenue").cast("double").alias("y"))
    return (monthly.groupBy("store_type")
            .agg(F.count(F.lit(1)).alias("months"), F.avg("y").alias("mean_monthly_sales"),
                 F.regr_slope("y", "x").alias("slope_per_month"))
            .filter(F.col("months") >= 2))


# ------------------------------------------------------------ product revenue
def top_products_by_revenue(orders, products, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest revenue."""
    per_product = (priced_orders(orders, products, ("product_name", "category"))
                   .groupBy("product_code")
                   .agg(F.first("product_name").alias("product_name"),
                        F.first("category").alias("category"), _units(), _revenue_sum()))
    best = top_k(per_product, k, [F.desc("revenue"), F.asc("product_code")])
    return best.select("product_code", "product_name", "category", "units",
                       round_money(F.col("revenue")).alias("total_sales"))


def category_revenue_share(orders, products) -> DataFrame:
    """Revenue and share of revenue per product category."""
    by_cat = priced_orders(orders, products, ("category",)).groupBy("category").agg(_revenue_sum())
    return with_share_of_total(by_cat, "revenue").select(
        "category", round_money(F.col("revenue")).alias("total_sales"), "percentage_total")


def removed_products_still_sold(orders, products) -> DataFrame:
    """Products marked ``Removed`` that orders still name, with units and revenue."""
    removed = products.filter(F.col("removed") == "Removed")
    return (priced_orders(orders, removed).groupBy("product_code")
            .agg(_lines(), _units(), _revenue_sum())
            .select("product_code", "order_lines", "units",
                    round_money(F.col("revenue")).alias("total_sales")))


def product_weights_extended(raw_products: DataFrame) -> DataFrame:
    """Every catalogue row's weight in kilograms, reading multipacks, ounces and any case."""
    return raw_products.select("_c0", "product_code", "weight",
                               weight_to_kg_extended("weight").alias("weight_kg"))


# ------------------------------------------------------------ calendar revenue
def monthly_revenue(orders, products, dates) -> DataFrame:
    """Unrounded revenue per (year, month)."""
    return (join_orders_dates(priced_orders(orders, products), dates)
            .groupBy("year", "month").agg(_revenue_sum()))


def best_month_per_year(orders, products, dates) -> DataFrame:
    """Each year's highest-revenue month (ties to the earlier month)."""
    monthly = monthly_revenue(orders, products, dates)
    best = monthly.groupBy("year").agg(F.max(F.struct(
        F.col("revenue"), (-F.col("month")).alias("neg_month"))).alias("b"))
    return best.select("year", (-F.col("b.neg_month")).cast("int").alias("month"),
                       round_money(F.col("b.revenue")).alias("total_sales"))


def month_over_month_growth(orders, products, dates) -> DataFrame:
    """Monthly revenue with the change from the immediately preceding calendar month.

    Runs on one row per month, so the ordered window is tiny.
    """
    monthly = monthly_revenue(orders, products, dates).withColumn(
        "m_index", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select((F.col("m_index") + 1).alias("m_index"),
                          F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(prev, "m_index", "left")
    growth = share_pct(F.col("revenue") - F.col("prev_revenue"), "prev_revenue")
    return joined.select(
        "year", "month", round_money(F.col("revenue")).alias("total_sales"),
        round_money(F.col("prev_revenue")).alias("previous_sales"),
        growth.alias("growth_pct"))


def running_revenue_by_year(orders, products, dates) -> DataFrame:
    """Monthly revenue and its running total within each year."""
    monthly = monthly_revenue(orders, products, dates)
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("year", "month", round_money(F.col("revenue")).alias("total_sales"),
                          round_money(F.sum("revenue").over(w)).alias("cumulative_sales"))


def sales_by_time_period(orders, products, dates) -> DataFrame:
    """Order lines and revenue per time-of-day period."""
    return (join_orders_dates(priced_orders(orders, products), dates)
            .groupBy("time_period").agg(_lines(), _revenue_sum())
            .select("time_period", "order_lines",
                    round_money(F.col("revenue")).alias("total_sales")))


def sales_by_weekday_hour(orders, products, dates) -> DataFrame:
    """Order lines and revenue by ISO weekday (1 = Monday) and hour of day."""
    timed = (with_sale_time(join_orders_dates(priced_orders(orders, products), dates))
             .filter(F.col("sale_date").isNotNull() & F.col("timestamp").isNotNull()))
    return (timed.groupBy((F.weekday("sale_date") + 1).cast("int").alias("weekday"),
                          F.substring("timestamp", 1, 2).cast("int").alias("hour"))
            .agg(_lines(), _revenue_sum())
            .select("weekday", "hour", "order_lines",
                    round_money(F.col("revenue")).alias("total_sales")))


def channel_share_by_year(orders, products, dates, web_code: str = WEB_STORE_CODE) -> DataFrame:
    """Online and offline revenue per year and the online share."""
    joined = join_orders_dates(priced_orders(orders, products), dates)
    web = sales_channel("store_code", web_code) == "Web"
    zero = F.lit(0).cast("decimal(38,2)")
    per_year = joined.groupBy("year").agg(
        F.coalesce(F.sum(F.when(web, F.col("revenue"))), zero).alias("web"),
        F.coalesce(F.sum(F.when(~web, F.col("revenue"))), zero).alias("offline"))
    return per_year.select(
        "year", round_money(F.col("web")).alias("web_sales"),
        round_money(F.col("offline")).alias("offline_sales"),
        share_pct(F.col("web"), F.col("web") + F.col("offline")).alias("web_share_pct"))


def order_facts_enriched(orders, products, stores, dates) -> DataFrame:
    """Every order line with product, store and sale-time attributes (left joins)."""
    prod = products.select("product_code", "product_price")
    st = stores.select("store_code", "store_type", "country_code")
    dt = dates.select("date_uuid", "year", "month", "day", "timestamp")
    wide = (orders.join(prod, "product_code", "left").join(st, "store_code", "left")
            .join(dt, "date_uuid", "left"))
    return wide.select(
        "index", "store_code", "product_code", "product_quantity", "product_price",
        line_revenue("product_quantity", "product_price").alias("revenue"),
        "store_type", "country_code", "year", "month", "day", "timestamp")


# ------------------------------------------------------------ customers
def card_provider_sales(orders, products, cards) -> DataFrame:
    """Order lines and revenue per card provider.

    The fact is reduced to one row per card number before it meets the card
    dimension, which grows with the business.
    """
    per_card = (priced_orders(orders, products).groupBy("card_number")
                .agg(_lines(), _revenue_sum()))
    return (per_card.join(cards.select("card_number", "card_provider"), "card_number")
            .groupBy("card_provider")
            .agg(F.sum("order_lines").cast("bigint").alias("order_lines"),
                 F.sum("revenue").alias("revenue"))
            .select("card_provider", "order_lines",
                    round_money(F.col("revenue")).alias("total_sales")))


def revenue_by_customer_country(orders, products, users) -> DataFrame:
    """Customers, order lines and revenue per user country code."""
    per_user = (priced_orders(orders, products).groupBy("user_uuid")
                .agg(_lines(), _revenue_sum()))
    joined = per_user.join(users.select("user_uuid", "country_code"), "user_uuid")
    return (joined.groupBy("country_code")
            .agg(F.countDistinct("user_uuid").alias("customers"),
                 F.sum("order_lines").cast("bigint").alias("order_lines"),
                 F.sum("revenue").alias("revenue"))
            .select("country_code", "customers", "order_lines",
                    round_money(F.col("revenue")).alias("total_sales")))


def whole_years(later: Column, earlier: Column) -> Column:
    """Completed years between two dates (negative when ``later`` is earlier)."""
    years = F.year(later) - F.year(earlier)
    before_birthday = (F.month(later) * 100 + F.dayofmonth(later)) < \
        (F.month(earlier) * 100 + F.dayofmonth(earlier))
    return years - F.when(before_birthday, 1).otherwise(0)


def revenue_by_age_band(orders, products, users, dates) -> DataFrame:
    """Revenue by the customer's ten-year age band at the sale date."""
    per_user_day = (_dated(priced_orders(orders, products), dates)
                    .filter(F.col("sale_date").isNotNull())
                    .groupBy("user_uuid", "sale_date").agg(_lines(), _revenue_sum()))
    dob = users.select("user_uuid", "date_of_birth").filter(F.col("date_of_birth").isNotNull())
    joined = per_user_day.join(dob, "user_uuid")
    band = (F.floor(whole_years(F.col("sale_date"), F.col("date_of_birth")) / 10) * 10).cast("int")
    return (joined.groupBy(band.alias("age_band"))
            .agg(F.sum("order_lines").cast("bigint").alias("order_lines"),
                 F.sum("revenue").alias("revenue"))
            .select("age_band", "order_lines", round_money(F.col("revenue")).alias("total_sales")))


def customer_lifetime_value(orders, products, dates) -> DataFrame:
    """Lifetime lines, units, revenue and first and last purchase date per customer."""
    priced = priced_orders(orders, products).filter(F.col("user_uuid").isNotNull())
    dated = _dated(priced, dates, "left")
    return (dated.groupBy("user_uuid")
            .agg(_lines(), _units(), _revenue_sum(),
                 F.min("sale_date").alias("first_purchase"),
                 F.max("sale_date").alias("last_purchase"))
            .select("user_uuid", "order_lines", "units",
                    round_money(F.col("revenue")).alias("total_sales"),
                    "first_purchase", "last_purchase"))


def user_sale_dates(orders, dates) -> DataFrame:
    """Distinct (user, valid sale date) pairs."""
    return (_dated(orders.filter(F.col("user_uuid").isNotNull()), dates)
            .filter(F.col("sale_date").isNotNull())
            .select("user_uuid", "sale_date").distinct())


def new_customers_per_month(orders, dates) -> DataFrame:
    """Customers whose first purchase falls in each month."""
    first = user_sale_dates(orders, dates).groupBy("user_uuid").agg(
        F.min("sale_date").alias("first"))
    return (first.groupBy(F.year("first").alias("year"), F.month("first").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def cohort_retention(orders, dates) -> DataFrame:
    """Active customers of each first-purchase-year cohort in each later year."""
    user_years = user_sale_dates(orders, dates).select(
        "user_uuid", F.year("sale_date").alias("year")).distinct()
    cohort = user_years.groupBy("user_uuid").agg(F.min("year").alias("cohort_year"))
    sizes = cohort.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_years.join(cohort, "user_uuid")
              .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_after"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort_year")
            .select("cohort_year", F.col("years_after").cast("int"), "cohort_size",
                    "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def customer_purchase_gaps(orders, dates) -> DataFrame:
    """Mean days between a customer's consecutive distinct purchase dates.

    Gaps between sorted neighbours telescope to ``(last - first) / (n - 1)``,
    so no per-customer sort is needed.
    """
    per_user = user_sale_dates(orders, dates).groupBy("user_uuid").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("sale_date").alias("lo"),
        F.max("sale_date").alias("hi"))
    return (per_user.filter(F.col("purchase_days") >= 2)
            .select("user_uuid", "purchase_days",
                    (F.datediff("hi", "lo") / (F.col("purchase_days") - 1)).alias("mean_gap_days")))


def customer_rfm_scores(orders, products, dates) -> DataFrame:
    """Recency, frequency and monetary values with 1-to-5 scores per customer.

    A score is ``1 + floor(5 s / N)`` where ``s`` counts the customers strictly
    worse; ``s`` comes from a distributed global rank, never a single-task sort.
    """
    dated = (_dated(priced_orders(orders, products), dates)
             .filter(F.col("sale_date").isNotNull() & F.col("user_uuid").isNotNull()))
    per_user = dated.groupBy("user_uuid").agg(
        F.max("sale_date").alias("last"), F.countDistinct("sale_date").alias("frequency"),
        _revenue_sum("monetary_raw")).checkpoint()  # one row per customer, read by all that follows
    users = with_global(per_user, per_user.agg(F.max("last").alias("latest")))
    users = users.withColumn("recency_days", F.datediff("latest", "last").cast("int"))
    # Recency and frequency take at most one value per day of the sales calendar.
    ranked = rank_by_counts(users, "recency_days", ascending=False, out="r_rank")
    ranked = rank_by_counts(ranked, "frequency", ascending=True, out="f_rank")
    ranked = global_rank(ranked, "monetary_raw", ascending=True, out="m_rank")
    scored = with_global(ranked, per_user.agg(F.count(F.lit(1)).alias("n")))

    def score(rank_col: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.col("n"))).cast("int")

    return scored.select("user_uuid", "recency_days", "frequency",
                         round_money(F.col("monetary_raw")).alias("monetary"),
                         score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
                         score("m_rank").alias("m_score"))


def orders_on_expired_cards(orders, cards, dates) -> DataFrame:
    """Order lines paid with a card whose expiry month had passed at the sale date."""
    pattern = r"^(0[1-9]|1[0-2])/([0-9]{2})\z"
    expiring = cards.filter(F.col("expiry_date").rlike(pattern)).select(
        "card_number", "expiry_date",
        F.last_day(F.make_date(F.regexp_extract("expiry_date", pattern, 2).cast("int") + 2000,
                               F.regexp_extract("expiry_date", pattern, 1).cast("int"),
                               F.lit(1))).alias("valid_through"))
    joined = _dated(orders.join(expiring, "card_number"), dates)
    return (joined.filter(F.col("sale_date") > F.col("valid_through"))
            .select("index", "card_number", "expiry_date", "sale_date"))


# ------------------------------------------------------------ sale sequences
def next_sale_gaps(orders, dates) -> DataFrame:
    """Each sale time with the next sale time in its year and the gap in seconds."""
    # Narrow and reused three times (cut points, ranges, carries): materialise once.
    # Null times leave after that; before it, Spark would test them in the scan of the
    # events and so repeat there the cleaning of every date part.
    times = (_dated(orders, dates).select("year", "sale_time").checkpoint()
             .filter(F.col("sale_time").isNotNull()))
    nxt = next_within(times, "year", "sale_time", "next_sale_time")
    return nxt.select("year", "sale_time", "next_sale_time",
                      ((F.unix_micros("next_sale_time") - F.unix_micros("sale_time"))
                       / F.lit(1_000_000.0)).alias("gap_seconds"))


def late_order_lines(orders, dates, threshold_days: int = 30) -> DataFrame:
    """Lines whose sale time trails the latest earlier-arriving sale time by more
    than ``threshold_days``. Arrival order is ``index``."""
    # Materialised once, and null times left out after that, as in next_sale_gaps.
    times = (_dated(orders, dates).select("index", "sale_time").checkpoint()
             .filter(F.col("sale_time").isNotNull()))
    hw = max_before(times, "index", "sale_time", "high_water")
    late = (F.unix_micros("high_water") - F.unix_micros("sale_time"))
    return (hw.filter(late > F.lit(threshold_days * 86_400_000_000))
            .select("index", "sale_time", "high_water",
                    F.floor(late / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds")))


# ------------------------------------------------------------ stores
def staff_by_store_type(stores) -> DataFrame:
    """Store count, total and mean staff per store type and country."""
    return stores.groupBy("store_type", "country_code").agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum("staff_numbers").cast("bigint").alias("total_staff"),
        F.avg("staff_numbers").cast("double").alias("mean_staff"))


def stores_opened_per_year(stores) -> DataFrame:
    """Stores opened per year and country, with the running count per country."""
    per_year = (stores.filter(F.col("opening_date").isNotNull())
                .groupBy(F.year("opening_date").alias("opening_year"), "country_code")
                .agg(F.count(F.lit(1)).alias("stores_opened")))
    w = Window.partitionBy("country_code").orderBy("opening_year") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative_stores", F.sum("stores_opened").over(w).cast("bigint"))


def stores_without_sales(orders, stores) -> DataFrame:
    """Store rows whose code no order line names.

    The fact is first reduced to its distinct store codes (a hash aggregate
    with map-side combine), so the anti join never shuffles order lines.
    """
    sold = orders.select("store_code").filter(F.col("store_code").isNotNull()).distinct()
    return (stores.filter(F.col("store_code").isNotNull())
            .join(sold, "store_code", "left_anti")
            .select("store_id", "store_code", "store_type", "country_code"))


# ------------------------------------------------------------ approximate
def approx_distinct_customers_per_store(orders, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per store code."""
    return orders.groupBy("store_code").agg(
        F.approx_count_distinct("user_uuid", rsd).cast("double").alias("distinct_customers"))


def approx_order_value_quantiles(orders, products, stores, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of order-line revenue per store type."""
    joined = join_orders_products_stores(orders, products, stores, ("store_type",))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("store_type").agg(q.alias("q"))
            .select("store_type", *[F.col("q")[i].cast("decimal(23,2)").alias(name)
                                    for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_products_by_units(orders, min_share: float = 0.01) -> DataFrame:
    """Products whose units reach ``min_share`` of all units.

    Product codes stay few, so per-code sums are exact after map-side partial
    aggregation; the estimates are therefore exact.
    """
    per_product = orders.groupBy("product_code").agg(F.sum("product_quantity").alias("units"))
    total = orders.agg(F.sum("product_quantity").alias("u"))
    return (with_global(per_product, total)
            .filter(F.col("units") >= F.col("u") * F.lit(min_share))
            .select("product_code", F.col("units").cast("double").alias("units_estimate")))


def write_order_facts(wide: DataFrame, target: str) -> str:
    """Write the enriched order lines partitioned by sale year, replacing the table.

    Readers filtering on ``year`` then prune to the matching folders.
    """
    from tillstar.sources.sinks import replace_table
    return replace_table(wide, target, partition_by=["year"])


# ------------------------------------------------------------ forecast and audit of revenue
def forecast_monthly_revenue(orders, products, stores, dates, months: int = 12) -> DataFrame:
    """Forecast each store type's revenue for the next ``months`` months, tested on the last ones.

    A month is forecast by the same month a year earlier: this follows the
    seasons, needs no fitting and never looks at the months it is tested on.
    ``months`` is at most 12. Months without revenue count as 0.
    """
    if not 1 <= months <= 12:
        raise ValueError("months must be from 1 to 12")
    monthly = monthly_store_type_revenue(orders, products, stores, dates) \
        .select("store_type", (F.col("year") * 12 + F.col("month") - 1).alias("at"), "revenue")
    # One row per month and type is left, so a window over all of them is small.
    monthly = monthly.withColumn("last", F.max("at").over(Window.partitionBy()))
    by_type = monthly.groupBy("store_type").agg(
        F.max("last").alias("last"), F.map_from_entries(F.collect_list(F.struct("at", "revenue"))).alias("known"))
    rows = by_type.withColumn("at", F.explode(F.sequence(F.col("last") - (months - 1), F.col("last") + months)))

    def revenue(at: Column) -> Column:
        return F.coalesce(F.try_element_at("known", at), F.lit(0))

    return rows.select(
        "store_type", F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"),
        F.when(F.col("at") <= F.col("last"), round_money(revenue(F.col("at")))).alias("actual_sales"),
        revenue(F.col("at") - 12).cast("double").alias("forecast_sales"))


def revenue_overstated_by_repeats(orders, products, dates) -> DataFrame:
    """Reported revenue per year beside the revenue when repeated rows count once."""
    joined = join_orders_dates(priced_orders(orders, products), dates)
    lines = joined.groupBy("year", "index", "product_price").agg(
        F.sum("revenue").alias("reported"), F.max("revenue").alias("single"))
    reported, single = F.col("reported"), F.col("single")
    return lines.groupBy("year").agg(F.sum("reported").alias("reported"), F.sum("single").alias("single")).select(
        "year", round_money(reported).alias("reported_sales"), round_money(single).alias("single_sales"),
        share_pct(reported - single, single).alias("overstated_pct"))
