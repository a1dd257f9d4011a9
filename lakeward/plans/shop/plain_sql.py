"""DuckDB reference queries used by the tests to cross-check the shop reports."""

_ORDERS = """
WITH priced AS (
    SELECT *, year(order_date)::INT AS year, month(order_date)::INT AS month,
           CASE WHEN isfinite(total_amount)
                THEN (total_amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT END AS cents
    FROM shop_orders
), completed AS (
    SELECT * FROM priced WHERE status = 'COMPLETED'
)"""
_TOTAL = "sum(cents)::DOUBLE / 100"
_MEAN = """(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents))
                                // nullif(2 * count(cents), 0)))::DOUBLE / 100"""

REVENUE_BY_CATEGORY = f"""{_ORDERS}
SELECT category, count(*) AS nb_commandes, {_TOTAL} AS revenu_total, {_MEAN} AS panier_moyen
FROM completed JOIN shop_products USING (product_id)
GROUP BY category
"""

MONTHLY_REVENUE_BY_CATEGORY = f"""{_ORDERS}
SELECT year, month, category, count(*) AS nb_commandes, {_TOTAL} AS revenu_total,
       {_MEAN} AS panier_moyen
FROM completed JOIN shop_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY year, month, category
"""

CANCELLATION_RATE_BY_COUNTRY = """
SELECT *, ((2000 * annulations + total) // (2 * total))::DOUBLE / 10 AS taux_annulation
FROM (
    SELECT country, count(*) AS total, count(*) FILTER (status = 'CANCELLED') AS annulations
    FROM shop_orders JOIN shop_customers USING (customer_id)
    GROUP BY country
)
WHERE total > 10
"""

TOP_COUNTRIES_BY_REVENUE = f"""{_ORDERS}
SELECT country, count(DISTINCT order_id) AS nb_commandes, {_TOTAL} AS ca_total,
       {_MEAN} AS panier_moyen
FROM completed JOIN shop_customers USING (customer_id)
GROUP BY country
ORDER BY ca_total DESC NULLS LAST, country NULLS LAST
LIMIT 10
"""

_TOP_CATEGORIES = f"""{_ORDERS}
SELECT category, count(*) AS nb_ventes, {_TOTAL} AS revenu
FROM priced JOIN shop_products USING (product_id)
WHERE {{counted}}
GROUP BY category
ORDER BY revenu DESC NULLS LAST, category NULLS LAST
LIMIT 5
"""
TOP_CATEGORIES_NOT_CANCELLED = _TOP_CATEGORIES.format(counted="status <> 'CANCELLED'")
TOP_CATEGORIES_COMPLETED = _TOP_CATEGORIES.format(counted="status = 'COMPLETED'")

TOP_CUSTOMERS = f"""{_ORDERS}
SELECT customer_id, first_name || ' ' || last_name AS client, country, count(*) AS nb_commandes,
       {_TOTAL} AS depenses_totales
FROM completed JOIN shop_customers USING (customer_id)
GROUP BY customer_id, client, country
ORDER BY depenses_totales DESC NULLS LAST, customer_id
LIMIT 5
"""

MONTHLY_SALES_OF_YEAR = f"""{_ORDERS}
SELECT year, month, count(*) AS nb_commandes, {_TOTAL} AS ca, {_MEAN} AS panier_moyen
FROM completed
WHERE year = 2024
GROUP BY year, month
"""

_RUNNING_SALES = f"""{_ORDERS}
SELECT year, month, count(*) AS nb_commandes, {_TOTAL} AS ca_mensuel,
       (sum(sum(cents)) OVER (ORDER BY year, month))::DOUBLE / 100 AS ca_cumule
FROM completed
WHERE order_date IS NOT NULL
GROUP BY year, month
"""
CUMULATIVE_MONTHLY_REVENUE = (
    f"SELECT year, month, ca_mensuel, ca_cumule FROM ({_RUNNING_SALES})"
)

LAKE_OVERVIEW = f"""
SELECT 'category' AS report, category AS label, nb_commandes, revenu_total AS amount,
       panier_moyen AS measure
FROM ({REVENUE_BY_CATEGORY})
UNION ALL
SELECT 'country', country, total, NULL, taux_annulation FROM ({CANCELLATION_RATE_BY_COUNTRY})
UNION ALL
SELECT 'month', printf('%04d-%02d', year, month), nb_commandes, ca_mensuel, ca_cumule
FROM ({_RUNNING_SALES})
"""

LAKE_ROW_COUNTS = """
SELECT 'orders' AS table_name, year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(*) AS nb_rows, min(order_id) AS min_id, max(order_id) AS max_id
FROM shop_orders
GROUP BY 2, 3
UNION ALL
SELECT 'customers', NULL, NULL, count(*), min(customer_id), max(customer_id) FROM shop_customers
UNION ALL
SELECT 'products', NULL, NULL, count(*), min(product_id), max(product_id) FROM shop_products
"""

ALL_CUSTOMERS = "SELECT * FROM shop_customers"

ORDERS_QUALITY_AUDIT = """
WITH counts AS (
    SELECT count(*) FILTER (o.customer_id IS NULL) AS null_customer,
           count(*) FILTER (o.product_id IS NULL) AS null_product,
           count(*) FILTER (order_date IS NULL) AS null_date,
           count(*) FILTER (total_amount IS NULL) AS null_amount,
           count(o.customer_id) - count(c.customer_id) AS unknown_customer,
           count(o.product_id) - count(p.product_id) AS unknown_product,
           count(*) - count(*) FILTER (status IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED'))
               AS unknown_status,
           count(*) FILTER (quantity < 1 OR quantity > 10) AS bad_quantity,
           count(*) FILTER (isfinite(unit_price) AND isfinite(total_amount)
                            AND abs(total_amount - quantity * unit_price) > 0.005)
               AS amount_mismatch
    FROM shop_orders o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN shop_products p ON p.product_id = o.product_id
)
SELECT test, anomalies, CASE WHEN anomalies = 0 THEN 'OK' ELSE 'ECHEC' END AS statut
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME test VALUE anomalies)
"""

CATEGORY_REVENUE_FORECAST = """
WITH sales AS (
    SELECT category, 12 * year(order_date) + month(order_date) - 1 AS month_no, total_amount,
           min(12 * year(order_date) + month(order_date) - 1) OVER () AS earliest,
           max(12 * year(order_date) + month(order_date) - 1) OVER () AS latest
    FROM shop_orders JOIN shop_products USING (product_id)
    WHERE status = 'COMPLETED' AND order_date IS NOT NULL
), calendar AS (
    SELECT *, unnest(generate_series(earliest, latest)) AS month_no
    FROM (SELECT DISTINCT category, earliest, latest FROM sales)
), monthly AS (
    SELECT c.category, c.earliest, c.latest, c.month_no - c.earliest AS t,
           coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue
    FROM calendar c
    LEFT JOIN sales s ON s.month_no = c.month_no AND s.category IS NOT DISTINCT FROM c.category
    GROUP BY 1, 2, 3, 4
), fits AS (
    SELECT category, earliest, latest,
           CASE WHEN count(*) = 1 THEN sum(revenue) ELSE regr_intercept(revenue, t) END
               AS intercept,
           CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(revenue, t) END AS slope
    FROM monthly
    GROUP BY 1, 2, 3
)
SELECT category, (month_no // 12)::INT AS year, (month_no % 12 + 1)::INT AS month, intercept, slope,
       intercept + slope * (month_no - earliest) AS forecast
FROM (SELECT *, latest + unnest([1, 2, 3]) AS month_no FROM fits)
"""
