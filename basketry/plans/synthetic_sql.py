"""Independent DuckDB statements reproducing the seeded synthetic tables (seed 42).

A draw is the first 15 hex digits of ``md5('<seed>:<field>:<ordinal>')`` read
as an integer, exactly as the Spark generator computes it; sizes come from the
shipped tables as in :mod:`basketry.plans.synthetic`.
"""

from basketry.plans.retail_sql import _PROFILE_COLUMNS, _profile_cte

SEED = 42


def _draw(field: str, ordinal: str = "i") -> str:
    return f"CAST(('0x' || substr(md5('{SEED}:{field}:' || {ordinal}), 1, 15)) AS BIGINT)"


_CITIES = "['New York', 'Los Angeles', 'Chicago', 'Houston', 'Phoenix', 'Philadelphia', 'San Antonio', 'San Diego']"
_CATEGORIES = "['Electronics', 'Books', 'Clothing', 'Home Goods', 'Sports', 'Toys']"

_N_USERS = "(SELECT COUNT(DISTINCT user_id) FROM users)"
_N_PRODUCTS = "(SELECT COUNT(DISTINCT product_id) FROM products)"
_N_ORDERS = "(SELECT COUNT(*) FROM order_lines)"


def _users(n: str) -> str:
    return f"""SELECT printf('user%03d', i) AS user_id, 'User ' || i AS name,
       CAST(18 + {_draw('age')} % 53 AS INTEGER) AS age,
       ({_CITIES})[1 + {_draw('city')} % 8] AS city
FROM (SELECT range AS i FROM range(1, {n} + 1))"""


def _products(n: str) -> str:
    return f"""SELECT printf('prod%03d', i) AS product_id,
       ({_CATEGORIES})[1 + {_draw('name_category')} % 6] || ' Item ' || i AS product_name,
       ({_CATEGORIES})[1 + {_draw('category')} % 6] AS category,
       CAST(CAST(500 + {_draw('price')} % 49501 AS DOUBLE) / CAST(100 AS DOUBLE) AS FLOAT) AS price
FROM (SELECT range AS i FROM range(1, {n} + 1))"""


def _orders(n: str, n_users: str, n_products: str) -> str:
    return f"""SELECT printf('order%03d', i) AS order_id,
       printf('user%03d', 1 + {_draw('user')} % {n_users}) AS user_id,
       printf('prod%03d', 1 + {_draw('product')} % {n_products}) AS product_id,
       CAST(1 + {_draw('quantity')} % 5 AS INTEGER) AS quantity,
       CAST(DATE '2022-01-01' + CAST({_draw('date')} % 729 AS INTEGER) AS DATE) AS order_date
FROM (SELECT range AS i FROM range(1, {n} + 1))"""


SYNTHETIC_USERS = _users(_N_USERS)

SYNTHETIC_PRODUCTS = _products(_N_PRODUCTS)

SYNTHETIC_ORDERS = _orders(_N_ORDERS, _N_USERS, _N_PRODUCTS)

SYNTHETIC_ORDERS_FOR_500 = f"""
WITH user_ids AS (
  SELECT user_id, ROW_NUMBER() OVER (ORDER BY user_id) - 1 AS idx
  FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
), product_ids AS (
  SELECT product_id, ROW_NUMBER() OVER (ORDER BY product_id) - 1 AS idx
  FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
), drawn AS (
  SELECT i, printf('order%03d', i) AS order_id,
         {_draw('user')} % (SELECT COUNT(*) FROM user_ids) AS user_idx,
         {_draw('product')} % (SELECT COUNT(*) FROM product_ids) AS product_idx,
         CAST(1 + {_draw('quantity')} % 5 AS INTEGER) AS quantity,
         CAST(DATE '2022-01-01' + CAST({_draw('date')} % 729 AS INTEGER) AS DATE) AS order_date
  FROM (SELECT range AS i FROM range(1, 501))
)
SELECT d.order_id, u.user_id, p.product_id, d.quantity, d.order_date
FROM drawn d JOIN user_ids u ON d.user_idx = u.idx JOIN product_ids p ON d.product_idx = p.idx"""

SYNTHETIC_RETAIL_DATASET = f"""
SELECT 'users' AS table_name, {_N_USERS} AS row_count, CAST(0 AS BIGINT) AS unresolved_keys
UNION ALL SELECT 'products', {_N_PRODUCTS}, 0
UNION ALL SELECT 'orders', {_N_ORDERS}, 0"""

SYNTHETIC_USER_PROFILE = (
    f"WITH gen_users AS ({_users(_N_USERS)}), gen_products AS ({_products(_N_PRODUCTS)}), "
    f"gen_orders AS ({_orders(_N_ORDERS, _N_USERS, _N_PRODUCTS)}), "
    + _profile_cte(users="gen_users", products="gen_products", lines="gen_orders")[len("WITH ") :]
    + f"SELECT {_PROFILE_COLUMNS} FROM profile ORDER BY user_id"
)
