"""Independent DuckDB statements for the retail jobs, used to cross-check them.

Each constant is plain DuckDB SQL over views named after the tables (users,
products, order_lines, customer, nation, part, orders, lineitem) and computes the
same rows as the job of the same name in :mod:`basketry.plans.retail`.
Money is summed in whole cents on both sides, so results match exactly.
"""

_PRICED = """
priced AS (
  SELECT l.order_id, l.user_id, l.product_id, l.quantity, l.order_date,
         p.product_name, p.category, p.price,
         CAST(l.quantity AS BIGINT) * CAST(ROUND(CAST(p.price AS DOUBLE) * 100) AS BIGINT) AS amount_cents
  FROM {lines} l JOIN {products} p ON l.product_id = p.product_id
)"""

_PER_USER = """
per_category AS (
  SELECT user_id, category, COUNT(*) AS n, COUNT(order_id) AS counted,
         SUM(amount_cents) AS cents, MAX(order_date) AS last_date
  FROM priced GROUP BY user_id, category
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY n DESC, category ASC NULLS LAST) AS rk
  FROM per_category
), per_user AS (
  SELECT user_id, CAST(SUM(counted) AS BIGINT) AS total_orders,
         CAST(COALESCE(SUM(cents), 0) AS BIGINT) AS cents,
         MAX(last_date) AS last_order_date,
         MAX(CASE WHEN rk = 1 THEN category END) AS favorite_category
  FROM ranked GROUP BY user_id
)"""

_PROFILE_SELECT = """
SELECT u.user_id, u.name, u.age, u.city,
       CAST(COALESCE(t.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(t.cents, 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_spent,
       CASE WHEN t.total_orders > 0
            THEN CAST(t.cents AS DOUBLE) / CAST(100 AS DOUBLE) / t.total_orders
            ELSE CAST(0 AS DOUBLE) END AS avg_order_value,
       t.favorite_category, t.last_order_date,
       CAST(COALESCE(t.cents, 0) AS BIGINT) AS spend_cents
FROM {users} u LEFT JOIN per_user t ON u.user_id = t.user_id"""


def _profile_cte(users: str = "users", products: str = "products", lines: str = "order_lines") -> str:
    priced = _PRICED.format(lines=lines, products=products)
    return (
        "WITH "
        + priced
        + ","
        + _PER_USER
        + ", profile AS ("
        + _PROFILE_SELECT.format(users=users)
        + ")\n"
    )


_PROFILE_COLUMNS = (
    "user_id, name, age, city, total_orders, total_spent, avg_order_value, "
    "favorite_category, last_order_date"
)

USER_PROFILE = _profile_cte() + f"SELECT {_PROFILE_COLUMNS} FROM profile ORDER BY user_id NULLS FIRST"

USER_PROFILE_SINCE_2023_07_01 = (
    "WITH recent AS (SELECT * FROM order_lines WHERE order_date >= DATE '2023-07-01'), "
    + _profile_cte(lines="recent")[len("WITH ") :]
    + f"SELECT {_PROFILE_COLUMNS} FROM profile ORDER BY user_id NULLS FIRST"
)

FIRST_20_PROFILES = (
    _profile_cte() + f"SELECT {_PROFILE_COLUMNS} FROM profile ORDER BY user_id NULLS FIRST, name NULLS FIRST, age NULLS FIRST, city NULLS FIRST LIMIT 20"
)

SHARED_STAR_PROFILE = (
    """WITH shop_users AS (
  SELECT c_custkey AS user_id, c_name AS name, CAST(18 + c_custkey % 53 AS INTEGER) AS age,
         n_name AS city
  FROM customer JOIN nation ON c_nationkey = n_nationkey
), shop_products AS (
  SELECT p_partkey AS product_id, p_name AS product_name, p_type AS category,
         p_retailprice AS price
  FROM part
), shop_lines AS (
  SELECT l_orderkey AS order_id, o_custkey AS user_id, l_partkey AS product_id,
         CAST(TRUNC(l_quantity) AS INTEGER) AS quantity, CAST(o_orderdate AS DATE) AS order_date
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
), """
    + _profile_cte(users="shop_users", products="shop_products", lines="shop_lines")[len("WITH ") :]
    + f"SELECT {_PROFILE_COLUMNS} FROM profile"
)

PRICED_ORDER_LINES = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """
SELECT order_id, user_id, product_id, quantity, order_date, product_name, category, price,
       CAST(amount_cents AS DOUBLE) / CAST(100 AS DOUBLE) AS item_total_spent
FROM priced"""
)

USER_ORDER_TOTALS = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + ","
    + _PER_USER
    + """
SELECT user_id, total_orders, CAST(cents AS DOUBLE) / CAST(100 AS DOUBLE) AS total_spent,
       CASE WHEN total_orders > 0 THEN CAST(cents AS DOUBLE) / CAST(100 AS DOUBLE) / total_orders
            ELSE CAST(0 AS DOUBLE) END AS avg_order_value,
       last_order_date
FROM per_user"""
)

USER_CATEGORY_COUNTS = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """
SELECT user_id, category, COUNT(*) AS category_count FROM priced GROUP BY user_id, category"""
)

USER_CATEGORY_SHARE = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """, counts AS (
  SELECT user_id, category, COUNT(*) AS category_count FROM priced GROUP BY user_id, category
)
SELECT user_id, category, category_count,
       CAST(category_count AS DOUBLE) / SUM(category_count) OVER (PARTITION BY user_id) AS share
FROM counts"""
)

USER_FAVORITE_CATEGORY = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + ","
    + _PER_USER
    + """
SELECT user_id, favorite_category FROM per_user WHERE user_id IS NOT NULL"""
)

USER_TOP_3_CATEGORIES = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + ","
    + _PER_USER
    + """
SELECT user_id, CAST(rk AS INTEGER) AS rank, category, n AS category_count
FROM ranked WHERE user_id IS NOT NULL AND rk <= 3"""
)

CATEGORY_REVENUE = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """
SELECT category, COUNT(*) AS lines, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(amount_cents), 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue,
       COUNT(DISTINCT user_id) AS buyers
FROM priced GROUP BY category"""
)

MONTHLY_REVENUE = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS lines,
       CAST(COALESCE(SUM(amount_cents), 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue,
       COUNT(DISTINCT user_id) AS buyers
FROM priced WHERE order_date IS NOT NULL GROUP BY 1"""
)

CITY_PROFILE_SUMMARY = (
    _profile_cte()
    + """SELECT city, COUNT(*) AS users, COUNT(last_order_date) AS buyers,
       CAST(SUM(total_orders) AS BIGINT) AS total_orders,
       CAST(SUM(spend_cents) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_spent,
       CASE WHEN COUNT(last_order_date) > 0
            THEN CAST(SUM(spend_cents) AS DOUBLE) / CAST(100 AS DOUBLE) / COUNT(last_order_date)
       END AS spend_per_buyer
FROM profile GROUP BY city"""
)

FAVORITE_CATEGORY_DISTRIBUTION = (
    _profile_cte()
    + """SELECT favorite_category, COUNT(*) AS users,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share
FROM profile GROUP BY favorite_category"""
)

TOP_100_SPENDERS = (
    _profile_cte()
    + """SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_spent DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
         user_id, total_orders, total_spent
  FROM profile
) WHERE rank <= 100"""
)

ORDER_LINES_QUALITY_REPORT = """
WITH flagged AS (
  SELECT l.*,
         EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS known_product,
         EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id) AS known_user
  FROM order_lines l
), counts AS (
  SELECT COUNT(*) AS total_rows,
         COUNT(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
         COUNT(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         COUNT(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
         COUNT(*) FILTER (WHERE product_id IS NOT NULL AND NOT known_product) AS unknown_product,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT known_user) AS unknown_user,
         COUNT(*) FILTER (WHERE quantity <= 0) AS non_positive_quantity,
         COUNT(*) FILTER (WHERE order_date < DATE '2022-01-01') AS before_2022
  FROM flagged
), repeats AS (
  SELECT COALESCE(SUM(n - 1), 0) AS repeated_rows FROM (
    SELECT COUNT(*) AS n FROM order_lines
    GROUP BY order_id, user_id, product_id, quantity, order_date
  )
)
SELECT "check", CAST("rows" AS BIGINT) AS "rows" FROM (
  SELECT 'rows' AS "check", total_rows AS "rows" FROM counts
  UNION ALL SELECT 'repeated_rows', repeated_rows FROM repeats
  UNION ALL SELECT 'null_order_id', null_order_id FROM counts
  UNION ALL SELECT 'null_user_id', null_user_id FROM counts
  UNION ALL SELECT 'null_product_id', null_product_id FROM counts
  UNION ALL SELECT 'null_quantity', null_quantity FROM counts
  UNION ALL SELECT 'null_order_date', null_order_date FROM counts
  UNION ALL SELECT 'unknown_product', unknown_product FROM counts
  UNION ALL SELECT 'unknown_user', unknown_user FROM counts
  UNION ALL SELECT 'non_positive_quantity', non_positive_quantity FROM counts
  UNION ALL SELECT 'before_2022', before_2022 FROM counts
)"""

DIMENSION_KEY_CHECK = """
SELECT 'users' AS table_name, user_id AS key, CAST(SUM(n) AS BIGINT) AS copies,
       COUNT(*) AS variants
FROM (SELECT user_id, name, age, city, COUNT(*) AS n FROM users WHERE user_id IS NOT NULL
      GROUP BY user_id, name, age, city)
GROUP BY user_id HAVING SUM(n) > 1
UNION ALL
SELECT 'products', product_id, CAST(SUM(n) AS BIGINT), COUNT(*)
FROM (SELECT product_id, product_name, category, price, COUNT(*) AS n FROM products
      WHERE product_id IS NOT NULL GROUP BY product_id, product_name, category, price)
GROUP BY product_id HAVING SUM(n) > 1"""

ORPHAN_ORDER_LINES = """
SELECT * FROM (
  SELECT l.order_id, l.user_id, l.product_id, l.quantity, l.order_date,
         CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
                THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = l.user_id)
                THEN 'unknown_user'
         END AS reason
  FROM order_lines l
) WHERE reason IS NOT NULL"""

ALL_ORDER_LINES = """
SELECT order_id, user_id, product_id, quantity, order_date FROM order_lines"""

CATEGORY_REVENUE_BY_MONTH = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS lines,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(amount_cents), 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue,
       COUNT(DISTINCT user_id) AS buyers
FROM priced WHERE order_date IS NOT NULL GROUP BY 1, 2"""
)

COHORT_RETENTION = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """,
dated AS (
  SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month, amount_cents
  FROM priced WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
first AS (SELECT user_id, MIN(month) AS cohort FROM dated GROUP BY user_id),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM first GROUP BY cohort)
SELECT cohort, month, ANY_VALUE(cohort_size) AS cohort_size, COUNT(DISTINCT user_id) AS buyers,
       CAST(COALESCE(SUM(amount_cents), 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS revenue
FROM dated JOIN first USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""
)

PRODUCTS_BOUGHT_TOGETHER = """
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b"""

USER_HISTORY = (
    "WITH "
    + _PRICED.format(lines="order_lines", products="products")
    + """,
seen AS (
  SELECT user_id, exported_at, name, age, city FROM user_exports WHERE user_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, exported_at
    ORDER BY city DESC NULLS LAST, name DESC NULLS LAST, age DESC NULLS LAST) = 1),
compared AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR name IS DISTINCT FROM LAG(name) OVER w
    OR age IS DISTINCT FROM LAG(age) OVER w OR city IS DISTINCT FROM LAG(city) OVER w AS starts
  FROM seen WINDOW w AS (PARTITION BY user_id ORDER BY exported_at)),
periods AS (
  SELECT user_id, exported_at AS valid_from, name, age, city,
         LEAD(exported_at) OVER (PARTITION BY user_id ORDER BY exported_at) AS valid_to
  FROM compared WHERE starts),
days AS (
  SELECT user_id, order_date, COUNT(order_id) AS orders, SUM(amount_cents) AS cents
  FROM priced WHERE order_date IS NOT NULL GROUP BY user_id, order_date),
placed AS (
  SELECT d.user_id, d.orders, d.cents,
         COALESCE(MAX(p.valid_from) FILTER (WHERE CAST(p.valid_from AS DATE) <= d.order_date), MIN(p.valid_from)) AS valid_from
  FROM days d JOIN periods p USING (user_id) GROUP BY d.user_id, d.order_date, d.orders, d.cents)
SELECT user_id, valid_from, ANY_VALUE(valid_to) AS valid_to, ANY_VALUE(name) AS name, ANY_VALUE(age) AS age,
       ANY_VALUE(city) AS city, CAST(COALESCE(SUM(orders), 0) AS BIGINT) AS total_orders,
       CAST(COALESCE(SUM(cents), 0) AS DOUBLE) / CAST(100 AS DOUBLE) AS total_spent
FROM periods LEFT JOIN placed USING (user_id, valid_from) GROUP BY user_id, valid_from"""
)
