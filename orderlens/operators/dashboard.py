"""Dashboard measures: headline KPIs, status splits, customer lifetime bands,
category and state views, time series, and the cross-filtered KPI row.

Scope: all orders of every status (canceled included), unlike the business
sales reports. Optional ``year`` (of purchase) and ``state`` (exact
``customer_state``) filters select orders; lifetime customer counts and the
top-N category sets are always computed over all data, before filtering.

``order_facts`` has one row per order (order ids are unique in the orders
table), so distinct order counts over it are plain row counts, which avoids a
distinct-aggregation stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.flags import GOOD_SCORE_MIN
from orderlens.functions.numeric import money, ratio
from orderlens.functions.states import country, state_name


def is_selected(year: int | None = None, state: str | None = None) -> Column:
    """Whether an order is in the dashboard's optional year and state selection."""
    selected = F.lit(True)
    if year is not None:
        # A timestamp range rather than year(ts) = y, so the predicate reaches
        # the Parquet scan and skips row groups outside the year.
        start = F.to_timestamp_ntz(F.lit(f"{int(year):04d}-01-01 00:00:00"))
        end = F.to_timestamp_ntz(F.lit(f"{int(year) + 1:04d}-01-01 00:00:00"))
        ts = F.col("order_purchase_timestamp")
        selected = (ts >= start) & (ts < end)
    if state is not None:
        selected = selected & (F.col("customer_state") == F.lit(state))
    return selected


def filter_orders(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """Apply the dashboard's optional year and state selectors."""
    return facts if year is None and state is None else facts.filter(is_selected(year, state))


def kpi_orders_customers(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """One row: orders and distinct real customers among them."""
    return filter_orders(facts, year, state).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )


def kpi_gmv_per_order(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """One row: goods value of all orders and goods value per order (orders without lines count)."""
    agg = filter_orders(facts, year, state).agg(
        F.sum("goods_gmv").alias("goods_gmv"), F.count(F.lit(1)).alias("orders")
    )
    return agg.select(money("goods_gmv").alias("goods_gmv"), ratio("goods_gmv", "orders").alias("gmv_per_order"))


def on_time_rate(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """One row: delivered orders, on-time among them, and the unrounded rate."""
    agg = filter_orders(facts, year, state).agg(
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count(F.when(F.col("is_late") == 0, 1)).alias("on_time"),
    )
    return agg.select("delivered", "on_time", ratio("on_time", "delivered").alias("on_time_rate"))


def good_rate(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """One row: reviewed orders, good (score >= 4) among them, and the unrounded rate."""
    agg = filter_orders(facts, year, state).agg(
        F.count("review_score").alias("reviewed"),
        F.count(F.when(F.col("review_score") >= GOOD_SCORE_MIN, 1)).alias("good"),
    )
    return agg.select("reviewed", "good", ratio("good", "reviewed").alias("good_rate"))


def _split(labelled: DataFrame) -> DataFrame:
    counts = labelled.filter(F.col("status").isNotNull()).groupBy("status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = F.sum("orders").over(Window.partitionBy())
    return counts.select("status", "orders", ratio(F.col("orders"), total).alias("share")).orderBy("status")


def on_time_status_split(
    facts: DataFrame, category: DataFrame, year: int | None = None, state: str | None = None
) -> DataFrame:
    """On-time vs late slices over orders carrying at least one translated category."""
    orders = filter_orders(facts, year, state).join(category.select("order_id"), "order_id", "left_semi")
    label = F.when(F.col("is_late") == 0, "on_time").when(F.col("is_late") == 1, "late")
    return _split(orders.select(label.alias("status")))


def good_status_split(
    facts: DataFrame, category: DataFrame, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Good vs not-good review slices over orders carrying a translated category."""
    orders = filter_orders(facts, year, state).join(category.select("order_id"), "order_id", "left_semi")
    score = F.col("review_score")
    label = F.when(score >= GOOD_SCORE_MIN, "good").when(score.isNotNull(), "not_good")
    return _split(orders.select(label.alias("status")))


def customer_order_count(facts: DataFrame) -> DataFrame:
    """Lifetime orders per real customer over all orders (a fixed, unfiltered value)."""
    return (
        facts.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _chosen_customers(facts: DataFrame, year: int | None, state: str | None) -> DataFrame:
    """Distinct customers of the selected orders with their lifetime order count.

    Both sides are keyed and shuffled by ``customer_unique_id``, so the join
    is partition-aligned.
    """
    chosen = (
        filter_orders(facts, year, state)
        .filter(F.col("customer_unique_id").isNotNull())
        .select("customer_unique_id")
        .distinct()
    )
    return chosen.join(customer_order_count(facts), "customer_unique_id")


def repeat_rate(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """One row: customers of the selected orders, those with >= 2 lifetime orders, the rate."""
    agg = _chosen_customers(facts, year, state).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers"),
    )
    return agg.select("customers", "repeat_customers", ratio("repeat_customers", "customers").alias("repeat_rate"))


def frequency_band(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """Customers of the selected orders per lifetime order-count band: 1, 2, 3, 4_plus."""
    n = F.col("orders")
    band = F.when(n >= 4, "4_plus").otherwise(n.cast("string"))
    return (
        _chosen_customers(facts, year, state)
        .groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("band")
    )


def order_category_amounts(orders: DataFrame, category_lines: DataFrame) -> DataFrame:
    """Order-by-category rows: goods and freight of the order's lines in each category.

    Only orders present in the orders table; lines with unknown products or
    untranslated categories are already absent from ``category_lines``.
    """
    return (
        category_lines.join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id", "category")
        .agg(F.sum("price").alias("category_goods"), F.sum("freight_value").alias("category_freight"))
    )


def _category_order_gmv(facts: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per category: the full goods value of each order containing it, and the category's own."""
    rows = amounts.join(facts.select("order_id", "goods_gmv"), "order_id")
    return rows.groupBy("category").agg(
        F.sum("goods_gmv").alias("order_gmv"), F.sum("category_goods").alias("category_gmv")
    )


def _top_categories(facts: DataFrame, amounts: DataFrame, k: int) -> DataFrame:
    order = [F.col("order_gmv").desc_nulls_last(), F.col("category").asc()]
    top = _category_order_gmv(facts, amounts).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("rank"), "category", "order_gmv", "category_gmv")


def category_top6(facts: DataFrame, amounts: DataFrame, k: int = 6) -> DataFrame:
    """Top-k categories by order goods value (each order's full value once per category)."""
    top = _top_categories(facts, amounts, k)
    return top.select(
        "rank", "category", money("order_gmv").alias("order_gmv"), money("category_gmv").alias("category_gmv")
    )


def category_window_max(
    facts: DataFrame, amounts: DataFrame, year: int | None = None, state: str | None = None
) -> DataFrame:
    """Per category its order goods value beside the largest over all categories."""
    per = _category_order_gmv(filter_orders(facts, year, state), amounts)
    return per.select(
        "category",
        money("order_gmv").alias("order_gmv"),
        money(F.max("order_gmv").over(Window.partitionBy())).alias("max_order_gmv"),
    ).orderBy("category")


def category_month_heatmap(
    facts: DataFrame,
    amounts: DataFrame,
    year: int | None = None,
    state: str | None = None,
    k: int = 6,
) -> DataFrame:
    """Category goods value per purchase year and month for the top-k categories.

    The top-k set is chosen over all data, the months over the selected orders.
    Both come from one aggregate by category and month; what is ranked after it
    has one row per category and month.
    """
    orders = facts.select(
        "order_id", "goods_gmv", F.year("order_purchase_timestamp").alias("purchase_year"), F.month("order_purchase_timestamp").alias("purchase_month"),
        F.when(is_selected(year, state), True).alias("chosen"))
    months = amounts.join(orders, "order_id").groupBy("category", "purchase_year", "purchase_month").agg(
        F.sum("goods_gmv").alias("order_gmv"), F.sum(F.when(F.col("chosen"), F.col("category_goods"))).alias("category_gmv"),
        F.count("chosen").alias("orders"))
    total = F.sum("order_gmv").over(Window.partitionBy("category"))
    rank = F.dense_rank().over(Window.orderBy(F.col("total").desc_nulls_last(), "category"))
    return (
        months.withColumn("total", total).withColumn("rank", rank).where((F.col("rank") <= k) & (F.col("orders") > 0))
        .select("category", "purchase_year", "purchase_month", money("category_gmv").alias("category_gmv"))
        .orderBy("category", "purchase_year", "purchase_month")
    )


def _state_gmv_sums(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_state").agg(F.sum("goods_gmv").alias("goods_gmv"))


def _state_order() -> list[Column]:
    return [F.col("goods_gmv").desc_nulls_last(), F.col("customer_state").asc_nulls_last()]


def state_top4(facts: DataFrame, k: int = 4) -> DataFrame:
    """Top-k customer states (as stored, NULL its own group) by goods value."""
    top = _state_gmv_sums(facts).orderBy(*_state_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_state_order()))
    return top.select(rank.cast("int").alias("rank"), "customer_state", money("goods_gmv").alias("goods_gmv"))


def state_gmv(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Goods value per customer state with full name, country and map bubble size."""
    sums = _state_gmv_sums(filter_orders(facts, year))
    return sums.select(
        "customer_state",
        state_name(F.col("customer_state")).alias("state_name"),
        country().alias("country"),
        money("goods_gmv").alias("goods_gmv"),
        money(F.col("goods_gmv") + 1).alias("bubble_size"),
    ).orderBy(F.col("customer_state").asc_nulls_last())


def state_gmv_rank(facts: DataFrame) -> DataFrame:
    """Unique rank of state groups by goods value; ties by state.

    States whose sum is NULL rank after all others, and the NULL state group
    comes last of all.
    """
    order = [F.col("customer_state").isNull(), F.col("goods_gmv").isNull(), *_state_order()]
    rank = F.row_number().over(Window.orderBy(*order))
    # One row per state group: the window runs over a result bounded by the state domain.
    return _state_gmv_sums(facts).select(
        "customer_state", money("goods_gmv").alias("goods_gmv"), rank.cast("int").alias("gmv_rank")
    ).orderBy("gmv_rank")


def monthly_gmv_orders(facts: DataFrame, state: str | None = None) -> DataFrame:
    """Per purchase month start: goods value and orders; months without goods value dropped."""
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month_start")
    agg = filter_orders(facts, state=state).groupBy(month).agg(
        F.sum("goods_gmv").alias("goods_gmv"), F.count(F.lit(1)).alias("orders")
    )
    return agg.filter(F.col("goods_gmv").isNotNull()).select(
        "month_start", money("goods_gmv").alias("goods_gmv"), "orders"
    ).orderBy("month_start")


def week_start(ts: str) -> Column:
    """Monday on or before the timestamp's calendar date."""
    return F.date_trunc("week", F.col(ts)).cast("date")


def weekly_orders(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """Orders per purchase week (weeks start on Monday)."""
    return (
        filter_orders(facts, year, state)
        .groupBy(week_start("order_purchase_timestamp").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("week_start")
    )


def order_years(orders: DataFrame) -> DataFrame:
    """Distinct purchase years offered by the year selector."""
    return (
        orders.select(F.year("order_purchase_timestamp").cast("int").alias("purchase_year"))
        .distinct()
        .orderBy("purchase_year")
    )


def monthly_customers_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct real customers per purchase month.

    HyperLogLog++ with relative standard deviation ``rsd`` keeps a fixed-size
    sketch per month instead of every customer id; the estimate is capped at
    the month's order count, which it can never exceed.
    """
    agg = facts.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("customers"),
    )
    return agg.select("purchase_month", "orders", F.least("customers", "orders").alias("customers")).orderBy(
        "purchase_month"
    )


def filtered_kpis(facts: DataFrame, year: int | None = None, state: str | None = None) -> DataFrame:
    """All headline KPIs in one row for a year / state selection.

    Order measures are one aggregate over the selected orders; the customer
    measures join the selected customers to lifetime counts taken over all
    orders and enter the order row as a scalar subquery.
    """
    chosen = filter_orders(facts, year, state)
    orders = chosen.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("goods_gmv").alias("goods_gmv"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count(F.when(F.col("is_late") == 0, 1)).alias("on_time"),
        F.count("review_score").alias("reviewed"),
        F.count(F.when(F.col("review_score") >= GOOD_SCORE_MIN, 1)).alias("good"),
    )
    customers = _chosen_customers(facts, year, state).agg(
        F.struct(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_customers"),
        ).alias("c")
    ).scalar()
    # The scalar subquery is referenced once; its fields are read from the column.
    return orders.select("*", customers.alias("c")).select(
        "orders",
        F.col("c.customers").alias("customers"),
        money("goods_gmv").alias("goods_gmv"),
        ratio("goods_gmv", "orders").alias("gmv_per_order"),
        ratio("on_time", "delivered").alias("on_time_rate"),
        ratio("good", "reviewed").alias("good_rate"),
        ratio("c.repeat_customers", "c.customers").alias("repeat_rate"),
    )


def dashboard_selections(facts: DataFrame) -> DataFrame:
    """The headline KPIs of :func:`filtered_kpis` for every choice of year and state, totals included.

    ``all_years`` and ``all_states`` mark what is not chosen; orders without a state
    form a state of their own. Orders are counted once per customer, year and
    state; every further step works on those counts. A customer counts once in each
    selection that has an order of theirs, with all their orders ever.
    """
    year = F.year("order_purchase_timestamp")
    measures = ["orders", "goods_gmv", "delivered", "on_time", "reviewed", "good"]
    cells = facts.groupBy("customer_unique_id", year.alias("purchase_year"), "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("goods_gmv").alias("goods_gmv"), F.count("order_delivered_customer_date").alias("delivered"),
        F.count(F.when(F.col("is_late") == 0, 1)).alias("on_time"), F.count("review_score").alias("reviewed"),
        F.count(F.when(F.col("review_score") >= GOOD_SCORE_MIN, 1)).alias("good"))

    def selections(year: Column, state: Column) -> Column:
        """The four selections that an order belongs to."""
        none_year, none_state = F.lit(None).cast("int"), F.lit(None).cast("string")
        return F.array(*[
            F.struct(F.lit(years).alias("all_years"), (none_year if years else year).alias("purchase_year"),
                     F.lit(states).alias("all_states"), (none_state if states else state).alias("customer_state"))
            for years in (True, False) for states in (True, False)])

    totals = cells.groupBy("purchase_year", "customer_state").agg(*(F.sum(m).alias(m) for m in measures)).select(
        F.explode(selections(F.col("purchase_year"), F.col("customer_state"))).alias("s"), *measures)
    people = cells.where("customer_unique_id is not null").groupBy("customer_unique_id").agg(
        F.sum("orders").alias("lifetime"), F.collect_set(F.struct("purchase_year", "customer_state")).alias("cells"))
    chosen = F.array_distinct(F.flatten(F.transform("cells", lambda c: selections(c["purchase_year"], c["customer_state"]))))
    customers = people.select(F.explode(chosen).alias("s"), "lifetime").groupBy("s").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("lifetime") >= 2, 1)).alias("repeat_customers"))
    both = totals.unionByName(customers, allowMissingColumns=True).groupBy("s").agg(
        *(F.sum(m).alias(m) for m in measures), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("customers", "repeat_customers")))
    return both.select(
        "s.*", "orders", "customers", money("goods_gmv").alias("goods_gmv"),
        F.when(F.col("goods_gmv").isNotNull(), ratio("goods_gmv", "orders")).alias("gmv_per_order"),
        ratio("on_time", "delivered").alias("on_time_rate"), ratio("good", "reviewed").alias("good_rate"),
        ratio("repeat_customers", "customers").alias("repeat_rate"))


DASHBOARD_SELECTIONS_SQL = """
WITH life AS (SELECT customer_unique_id, COUNT(*) AS n FROM order_facts WHERE customer_unique_id IS NOT NULL GROUP BY 1),
f AS (SELECT f.*, year(order_purchase_timestamp) AS y, l.n FROM order_facts f LEFT JOIN life l ON l.customer_unique_id = f.customer_unique_id)
SELECT GROUPING(y) = 1 AS all_years, CAST(y AS INTEGER) AS purchase_year, GROUPING(customer_state) = 1 AS all_states, customer_state,
       COUNT(*) AS orders, COUNT(DISTINCT customer_unique_id) AS customers, CAST(SUM(goods_gmv) AS DOUBLE) AS goods_gmv,
       CAST(SUM(goods_gmv) AS DOUBLE) / COUNT(*) AS gmv_per_order,
       COUNT(CASE WHEN is_late = 0 THEN 1 END) * 1.0::DOUBLE / NULLIF(COUNT(is_late), 0) AS on_time_rate,
       COUNT(CASE WHEN review_score >= 4 THEN 1 END) * 1.0::DOUBLE / NULLIF(COUNT(review_score), 0) AS good_rate,
       COUNT(DISTINCT CASE WHEN n >= 2 THEN customer_unique_id END) * 1.0::DOUBLE / NULLIF(COUNT(DISTINCT customer_unique_id), 0) AS repeat_rate
FROM f GROUP BY CUBE (y, customer_state)"""


def state_full_name(customers: DataFrame) -> DataFrame:
    """Distinct customer states with full name (exact codes only) and country."""
    return (
        customers.select("customer_state")
        .distinct()
        .select(
            "customer_state",
            state_name(F.col("customer_state")).alias("state_name"),
            country().alias("country"),
        )
        .orderBy(F.col("customer_state").asc_nulls_last())
    )


KPI_ORDERS_CUSTOMERS_SQL = """
SELECT COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_unique_id) AS customers FROM order_facts"""

KPI_GMV_PER_ORDER_SQL = """
SELECT CAST(SUM(goods_gmv) AS DOUBLE) AS goods_gmv,
       CAST(SUM(goods_gmv) AS DOUBLE) / COUNT(DISTINCT order_id) AS gmv_per_order FROM order_facts"""

ON_TIME_RATE_SQL = """
SELECT COUNT(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL THEN order_id END) AS delivered,
       COUNT(DISTINCT CASE WHEN is_late = 0 THEN order_id END) AS on_time,
       COUNT(DISTINCT CASE WHEN is_late = 0 THEN order_id END) * 1.0
         / NULLIF(COUNT(DISTINCT CASE WHEN order_delivered_customer_date IS NOT NULL THEN order_id END), 0) AS on_time_rate
FROM order_facts"""

GOOD_RATE_SQL = """
SELECT COUNT(DISTINCT CASE WHEN review_score IS NOT NULL THEN order_id END) AS reviewed,
       COUNT(DISTINCT CASE WHEN review_score >= 4 THEN order_id END) AS good,
       COUNT(DISTINCT CASE WHEN review_score >= 4 THEN order_id END) * 1.0
         / NULLIF(COUNT(DISTINCT CASE WHEN review_score IS NOT NULL THEN order_id END), 0) AS good_rate
FROM order_facts"""

ON_TIME_STATUS_SPLIT_SQL = """
WITH l AS (SELECT CASE WHEN f.is_late = 0 THEN 'on_time' WHEN f.is_late = 1 THEN 'late' END AS status,
                  f.order_id
           FROM order_facts f WHERE f.order_id IN (SELECT order_id FROM order_category))
SELECT status, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT order_id) * 1.0 / SUM(COUNT(DISTINCT order_id)) OVER () AS share
FROM l WHERE status IS NOT NULL GROUP BY status ORDER BY status"""

GOOD_STATUS_SPLIT_SQL = """
WITH l AS (SELECT CASE WHEN f.review_score >= 4 THEN 'good' WHEN f.review_score IS NOT NULL THEN 'not_good' END AS status,
                  f.order_id
           FROM order_facts f WHERE f.order_id IN (SELECT order_id FROM order_category))
SELECT status, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT order_id) * 1.0 / SUM(COUNT(DISTINCT order_id)) OVER () AS share
FROM l WHERE status IS NOT NULL GROUP BY status ORDER BY status"""

CUSTOMER_ORDER_COUNT_SQL = """
SELECT customer_unique_id, COUNT(DISTINCT order_id) AS orders FROM order_facts
WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""

REPEAT_RATE_SQL = f"""
WITH c AS ({CUSTOMER_ORDER_COUNT_SQL})
SELECT COUNT(*) AS customers, COUNT(CASE WHEN orders >= 2 THEN 1 END) AS repeat_customers,
       COUNT(CASE WHEN orders >= 2 THEN 1 END) * 1.0 / NULLIF(COUNT(*), 0) AS repeat_rate FROM c"""

FREQUENCY_BAND_SQL = f"""
WITH c AS ({CUSTOMER_ORDER_COUNT_SQL})
SELECT CASE WHEN orders >= 4 THEN '4_plus' ELSE CAST(orders AS VARCHAR) END AS band, COUNT(*) AS customers
FROM c GROUP BY 1 ORDER BY 1"""

_ORDER_CATEGORY_ROWS_SQL = """
SELECT i.order_id, t.product_category_name_english AS category,
       SUM(i.price) AS category_goods, SUM(i.freight_value) AS category_freight
FROM order_items i
JOIN products p ON p.product_id = i.product_id
JOIN category_translation t ON t.product_category_name = p.product_category_name
WHERE i.order_id IN (SELECT order_id FROM shop_orders)
GROUP BY i.order_id, t.product_category_name_english"""

_CATEGORY_ORDER_GMV_SQL = f"""
SELECT r.category, SUM(f.goods_gmv) AS order_gmv, SUM(r.category_goods) AS category_gmv
FROM ({_ORDER_CATEGORY_ROWS_SQL}) r JOIN order_facts f ON f.order_id = r.order_id
GROUP BY r.category"""

CATEGORY_TOP6_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY order_gmv DESC NULLS LAST, category) AS INTEGER) AS rank,
       category, CAST(order_gmv AS DOUBLE) AS order_gmv, CAST(category_gmv AS DOUBLE) AS category_gmv
FROM ({_CATEGORY_ORDER_GMV_SQL}) g ORDER BY order_gmv DESC NULLS LAST, category LIMIT 6"""

CATEGORY_WINDOW_MAX_SQL = f"""
SELECT category, CAST(order_gmv AS DOUBLE) AS order_gmv, CAST(MAX(order_gmv) OVER () AS DOUBLE) AS max_order_gmv
FROM ({_CATEGORY_ORDER_GMV_SQL}) g ORDER BY category"""

CATEGORY_MONTH_HEATMAP_SQL = f"""
WITH top AS (SELECT category FROM ({_CATEGORY_ORDER_GMV_SQL}) g
             ORDER BY order_gmv DESC NULLS LAST, category LIMIT 6)
SELECT r.category, CAST(year(f.order_purchase_timestamp) AS INTEGER) AS purchase_year,
       CAST(month(f.order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(SUM(r.category_goods) AS DOUBLE) AS category_gmv
FROM ({_ORDER_CATEGORY_ROWS_SQL}) r JOIN order_facts f ON f.order_id = r.order_id
WHERE r.category IN (SELECT category FROM top)
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

STATE_TOP4_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY goods_gmv DESC NULLS LAST, customer_state ASC NULLS LAST) AS INTEGER) AS rank,
       customer_state, CAST(goods_gmv AS DOUBLE) AS goods_gmv
FROM (SELECT customer_state, SUM(goods_gmv) AS goods_gmv FROM order_facts GROUP BY customer_state) s
ORDER BY rank LIMIT 4"""

_STATE_NAMES_SQL = """
(VALUES ('AC', 'Acre'), ('AL', 'Alagoas'), ('AM', 'Amazonas'), ('AP', 'Amapa'), ('BA', 'Bahia'),
        ('CE', 'Ceara'), ('DF', 'Distrito Federal'), ('ES', 'Espirito Santo'), ('GO', 'Goias'),
        ('MA', 'Maranhao'), ('MG', 'Minas Gerais'), ('MS', 'Mato Grosso do Sul'), ('MT', 'Mato Grosso'),
        ('PA', 'Para'), ('PB', 'Paraiba'), ('PE', 'Pernambuco'), ('PI', 'Piaui'), ('PR', 'Parana'),
        ('RJ', 'Rio de Janeiro'), ('RN', 'Rio Grande do Norte'), ('RO', 'Rondonia'), ('RR', 'Roraima'),
        ('RS', 'Rio Grande do Sul'), ('SC', 'Santa Catarina'), ('SE', 'Sergipe'), ('SP', 'Sao Paulo'),
        ('TO', 'Tocantins')) AS n(code, name)"""

STATE_GMV_SQL = f"""
SELECT s.customer_state, n.name AS state_name, 'Brazil' AS country, CAST(s.goods_gmv AS DOUBLE) AS goods_gmv,
       CAST(s.goods_gmv + 1 AS DOUBLE) AS bubble_size
FROM (SELECT customer_state, SUM(goods_gmv) AS goods_gmv FROM order_facts GROUP BY customer_state) s
LEFT JOIN {_STATE_NAMES_SQL} ON n.code = s.customer_state
ORDER BY s.customer_state NULLS LAST"""

STATE_GMV_RANK_SQL = """
SELECT customer_state, CAST(goods_gmv AS DOUBLE) AS goods_gmv,
       CAST(ROW_NUMBER() OVER (ORDER BY customer_state IS NULL, goods_gmv IS NULL, goods_gmv DESC,
                               customer_state ASC) AS INTEGER) AS gmv_rank
FROM (SELECT customer_state, SUM(goods_gmv) AS goods_gmv FROM order_facts GROUP BY customer_state) s
ORDER BY gmv_rank"""

MONTHLY_GMV_ORDERS_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
       CAST(SUM(goods_gmv) AS DOUBLE) AS goods_gmv, COUNT(DISTINCT order_id) AS orders
FROM order_facts GROUP BY 1 HAVING SUM(goods_gmv) IS NOT NULL ORDER BY 1"""

WEEKLY_ORDERS_SQL = """
SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week_start, COUNT(DISTINCT order_id) AS orders
FROM shop_orders GROUP BY 1 ORDER BY 1"""

ORDER_YEARS_SQL = """
SELECT DISTINCT CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year FROM shop_orders ORDER BY 1"""

FILTERED_KPIS_SQL = f"""
WITH c AS ({CUSTOMER_ORDER_COUNT_SQL})
SELECT (SELECT COUNT(DISTINCT order_id) FROM order_facts) AS orders,
       (SELECT COUNT(*) FROM c) AS customers,
       (SELECT CAST(SUM(goods_gmv) AS DOUBLE) FROM order_facts) AS goods_gmv,
       (SELECT CAST(SUM(goods_gmv) AS DOUBLE) / COUNT(*) FROM order_facts) AS gmv_per_order,
       (SELECT COUNT(CASE WHEN is_late = 0 THEN 1 END) * 1.0 / NULLIF(COUNT(order_delivered_customer_date), 0) FROM order_facts) AS on_time_rate,
       (SELECT COUNT(CASE WHEN review_score >= 4 THEN 1 END) * 1.0 / NULLIF(COUNT(review_score), 0) FROM order_facts) AS good_rate,
       (SELECT COUNT(CASE WHEN orders >= 2 THEN 1 END) * 1.0 / NULLIF(COUNT(*), 0) FROM c) AS repeat_rate"""

STATE_FULL_NAME_SQL = f"""
SELECT s.customer_state, n.name AS state_name, 'Brazil' AS country
FROM (SELECT DISTINCT customer_state FROM order_customers) s
LEFT JOIN {_STATE_NAMES_SQL} ON n.code = s.customer_state
ORDER BY s.customer_state NULLS LAST"""
