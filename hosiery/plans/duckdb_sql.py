"""DuckDB SQL stating what the reports return, over the landed topic tables
registered as views under their table names. The tests run each statement
and compare it with the Spark report; nothing in the library executes them.

Timestamps are handled as epoch microseconds and returned as naive UTC
TIMESTAMPs so results do not depend on a session time zone.
"""

# Each sale message once, and the well-formed ones as flat rows with measures.
WELL_FORMED_SALES = """
WITH msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", epoch_us("timestamp") AS ts_us, value
  FROM sale_messages
),
parsed AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j
  FROM msgs
),
sales AS (
  SELECT "partition", "offset", make_timestamp(ts_us) AS ts, ts_us,
         j->>'id' AS sale_id,
         j->'sock'->>'id' AS sock_id,
         j->'sock'->>'type' AS type,
         j->'sock'->>'supplier_id' AS supplier_id,
         j->>'customer_name' AS customer_name,
         CAST(j->'sock'->>'price' AS DOUBLE) AS unit_cost,
         CAST(j->>'price_per_pair' AS DOUBLE) AS price_per_pair,
         COALESCE(CAST(j->>'quantity' AS BIGINT), 0) AS quantity
  FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.id') = 'VARCHAR'
    AND json_type(j, '$.sock') = 'OBJECT'
    AND json_type(j, '$.sock.id') = 'VARCHAR'
    AND json_type(j, '$.sock.price') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND json_type(j, '$.sock.type') = 'VARCHAR'
    AND (j->'sock'->>'type') IN ('INVISIBLE', 'LOW_CUT', 'OVER_THE_CALF')
    AND json_type(j, '$.sock.supplier_id') = 'VARCHAR'
    AND json_type(j, '$.price_per_pair') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
    AND COALESCE(json_type(j, '$.quantity'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
    AND COALESCE(json_type(j, '$.customer_name'), 'NULL') IN ('VARCHAR', 'NULL')
),
facts AS (
  SELECT *, price_per_pair * quantity AS revenue, unit_cost * quantity AS expense,
         price_per_pair * quantity - unit_cost * quantity AS profit,
         unit_cost + quantity AS spend_as_coded
  FROM sales
)
"""

SALE_MEASURES = WELL_FORMED_SALES + """
SELECT "partition", "offset", sale_id, sock_id, type, supplier_id, customer_name, ts,
       quantity, revenue, expense, profit, spend_as_coded
FROM facts
"""

LOSS_MAKING_SALES = WELL_FORMED_SALES + """
SELECT "partition", "offset", sale_id, sock_id, supplier_id, quantity,
       (unit_cost - price_per_pair) * quantity AS loss
FROM facts WHERE price_per_pair < unit_cost AND quantity > 0
"""

REVENUE_PER_SOCK = WELL_FORMED_SALES + "SELECT sock_id, sum(revenue) AS revenue FROM facts GROUP BY sock_id"
EXPENSES_PER_SOCK = WELL_FORMED_SALES + "SELECT sock_id, sum(expense) AS expense FROM facts GROUP BY sock_id"
PROFIT_PER_SOCK = WELL_FORMED_SALES + "SELECT sock_id, sum(profit) AS profit FROM facts GROUP BY sock_id"

TOP_SOCKS_BY_PROFIT = WELL_FORMED_SALES + """
SELECT CAST(row_number() OVER (ORDER BY profit DESC, sock_id) AS INTEGER) AS rank, sock_id, profit
FROM (SELECT sock_id, sum(profit) AS profit FROM facts GROUP BY sock_id)
ORDER BY profit DESC, sock_id LIMIT 10
"""

TOTAL_REVENUE = WELL_FORMED_SALES + "SELECT sum(revenue) AS revenue FROM facts HAVING count(*) > 0"
TOTAL_EXPENSES = WELL_FORMED_SALES + "SELECT sum(expense) AS expense FROM facts HAVING count(*) > 0"
TOTAL_PROFIT = WELL_FORMED_SALES + "SELECT sum(profit) AS profit FROM facts HAVING count(*) > 0"

PROFIT_PER_TYPE = WELL_FORMED_SALES + """
SELECT type, count(*) AS sales, sum(revenue) AS revenue, sum(expense) AS expense,
       sum(profit) AS profit
FROM facts GROUP BY type
"""

TOP_PROFIT_TYPE = WELL_FORMED_SALES + """
SELECT type, sum(profit) AS profit FROM facts GROUP BY type
ORDER BY profit DESC, type LIMIT 1
"""

TOP_PROFIT_TYPE_AS_CODED = WELL_FORMED_SALES + """
, last_sale AS (SELECT type FROM facts ORDER BY ts_us DESC, "partition" DESC, "offset" DESC LIMIT 1)
SELECT t.type, t.profit
FROM last_sale JOIN (SELECT type, sum(profit) AS profit FROM facts GROUP BY type) t USING (type)
"""

AVG_PURCHASE_SPEND_BY_TYPE_AS_CODED = WELL_FORMED_SALES + """
SELECT type, avg(spend_as_coded) AS avg_spend FROM facts GROUP BY type
"""

AVG_PURCHASE_SPEND_AS_CODED = WELL_FORMED_SALES + """
SELECT avg(spend_as_coded) AS avg_spend FROM facts HAVING count(*) > 0
"""

CUSTOMER_SPEND = WELL_FORMED_SALES + """
SELECT customer_name, count(*) AS sales, sum(quantity) AS pairs, sum(revenue) AS spent
FROM facts GROUP BY customer_name
"""

SALES_PER_CUSTOMER_AND_TYPE = WELL_FORMED_SALES + """
SELECT customer_name, type, count(*) AS sales, sum(quantity) AS pairs
FROM facts GROUP BY customer_name, type
"""

DAILY_TOTALS_BY_TYPE = WELL_FORMED_SALES + """
SELECT CAST(make_timestamp(ts_us - (ts_us % 86400000000)) AS DATE) AS day, type,
       count(*) AS sales, sum(quantity) AS quantity, sum(revenue) AS revenue,
       sum(expense) AS expense, sum(profit) AS profit
FROM facts GROUP BY 1, 2
"""

PROFIT_BY_SUPPLIER_AND_TYPE = WELL_FORMED_SALES + """
SELECT supplier_id, type, count(*) AS sales, sum(revenue) AS revenue,
       sum(expense) AS expense, sum(profit) AS profit
FROM facts GROUP BY supplier_id, type
"""


def window_totals(seconds: int) -> str:
    size = seconds * 1_000_000
    return WELL_FORMED_SALES + f"""
SELECT make_timestamp(ts_us - (ts_us % {size})) AS window_start,
       make_timestamp(ts_us - (ts_us % {size}) + {size}) AS window_end,
       count(*) AS sales, sum(revenue) AS revenue, sum(expense) AS expense,
       sum(profit) AS profit
FROM facts GROUP BY 1, 2
"""


HOURLY_TOTALS = window_totals(3600)
WINDOW_TOTALS_15S = window_totals(15)

LAST_HOUR_TOTALS = f"""
SELECT * FROM ({HOURLY_TOTALS}) ORDER BY window_start DESC LIMIT 1
"""
LAST_HOUR_REVENUE = f"SELECT window_start, window_end, revenue FROM ({LAST_HOUR_TOTALS})"
LAST_HOUR_EXPENSES = f"SELECT window_start, window_end, expense FROM ({LAST_HOUR_TOTALS})"
LAST_HOUR_PROFIT = f"SELECT window_start, window_end, profit FROM ({LAST_HOUR_TOTALS})"
LAST_WINDOW_TOTALS_AS_CODED = f"""
SELECT window_start, window_end, revenue, expense, profit
FROM ({WINDOW_TOTALS_15S}) ORDER BY window_start DESC LIMIT 1
"""

# Zero-grace lateness: per partition, the largest timestamp among earlier
# well-formed sales in offset order.
LATE_SALES_BASE = WELL_FORMED_SALES + """
, timed AS (
  SELECT *, max(ts_us) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_us,
         ts_us - (ts_us % 3600000000) AS start_us
  FROM facts
),
flagged AS (
  SELECT *, COALESCE(start_us + 3600000000 <= stream_us, false) AS late FROM timed
)
"""

LATE_SALES = LATE_SALES_BASE + """
SELECT "partition", "offset", ts, make_timestamp(start_us) AS window_start,
       make_timestamp(stream_us) AS stream_time
FROM flagged WHERE late
"""

HOURLY_TOTALS_ZERO_GRACE = LATE_SALES_BASE + """
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end,
       count(*) AS sales, sum(revenue) AS revenue, sum(expense) AS expense, sum(profit) AS profit
FROM flagged WHERE NOT late GROUP BY start_us
"""

HOURLY_PROFIT_BY_SUPPLIER = WELL_FORMED_SALES + """
SELECT make_timestamp(ts_us - (ts_us % 3600000000)) AS window_start, supplier_id,
       count(*) AS sales, sum(revenue) AS revenue, sum(profit) AS profit
FROM facts GROUP BY 1, 2
"""

APPROX_DISTINCT_CUSTOMERS_HOURLY = WELL_FORMED_SALES + """
SELECT make_timestamp(ts_us - (ts_us % 3600000000)) AS window_start,
       count(DISTINCT customer_name) AS customers
FROM facts GROUP BY 1
"""


# ------------------------------------------------------------------ changes

def _change_events(table: str, fields: dict[str, str]) -> str:
    """Each change message once with its typed after-image fields."""
    cols = ",\n         ".join(
        f"CAST(p->'after'->>'{name}' AS {sql_type}) AS {name}" for name, sql_type in fields.items())
    return f"""
{table}_msgs AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         "partition", "offset", epoch_us("timestamp") AS ts_us, key, value
  FROM {table}
),
{table}_events AS (
  SELECT "partition", "offset", ts_us, make_timestamp(ts_us) AS ts,
         value IS NULL AS is_tombstone,
         p->>'op' AS op,
         COALESCE(json_type(p, '$.after') = 'OBJECT', false) AS has_after,
         COALESCE(p->'after'->>'id', p->'before'->>'id', key::JSON->>'id') AS id,
         {cols}
  FROM (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                       THEN value::JSON->'payload' END AS p FROM {table}_msgs)
)"""


SUPPLIER_EVENTS = "WITH " + _change_events("supplier_changes", {"name": "VARCHAR"})
SOCK_EVENTS = "WITH " + _change_events(
    "sock_changes", {"price": "BIGINT", "type": "VARCHAR", "supplier_id": "VARCHAR"})
BOTH_EVENTS = ("WITH " + _change_events("supplier_changes", {"name": "VARCHAR"}) + ","
               + _change_events("sock_changes",
                                {"price": "BIGINT", "type": "VARCHAR", "supplier_id": "VARCHAR"}))

SUPPLIER_AFTER_IMAGES = SUPPLIER_EVENTS + """
SELECT "partition", "offset", ts, op, id, name FROM supplier_changes_events WHERE has_after
"""

SOCK_AFTER_IMAGES = SOCK_EVENTS + """
SELECT "partition", "offset", ts, op, id, price, type, supplier_id
FROM sock_changes_events WHERE has_after
"""

_CURRENT = """
SELECT * FROM {t}_events WHERE NOT is_tombstone AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
"""

LOAD_SUPPLIERS = SUPPLIER_EVENTS + f"""
SELECT id, name FROM ({_CURRENT.format(t="supplier_changes")}) WHERE has_after
"""

LIST_SOCKS = SOCK_EVENTS + f"""
SELECT id, price, type, supplier_id FROM ({_CURRENT.format(t="sock_changes")}) WHERE has_after
"""

LIST_SUPPLIERS = SUPPLIER_EVENTS + f"""
, cur AS (SELECT id, name FROM ({_CURRENT.format(t="supplier_changes")}) WHERE has_after),
first AS (
  SELECT id, min((ts_us, "partition", "offset")) AS f
  FROM supplier_changes_events WHERE NOT is_tombstone AND id IS NOT NULL GROUP BY id
)
SELECT string_agg(name, ', ' ORDER BY f) AS suppliers
FROM cur JOIN first USING (id) WHERE name IS NOT NULL
HAVING count(*) > 0
"""

LIST_SUPPLIERS_AS_CODED = SUPPLIER_EVENTS + """
SELECT string_agg(name, ', ' ORDER BY ts_us, "partition", "offset") AS suppliers
FROM supplier_changes_events WHERE has_after AND name IS NOT NULL
HAVING count(*) > 0
"""


def _history(t: str, attrs: list[str], out_key: str, out_cols: list[str]) -> str:
    tup = "(" + ", ".join(attrs) + ")" if len(attrs) > 1 else attrs[0]
    return f"""
, live AS (SELECT * FROM {t}_events WHERE NOT is_tombstone AND id IS NOT NULL),
imgs AS (
  SELECT id, "offset", ts_us, {", ".join(attrs)},
         lag({tup}) OVER w AS prev, row_number() OVER w AS rn
  FROM live WHERE has_after WINDOW w AS (PARTITION BY id ORDER BY "offset")
),
ev AS (
  SELECT id, "offset", ts_us, {", ".join(attrs)}, false AS is_del
  FROM imgs WHERE rn = 1 OR prev IS DISTINCT FROM {tup}
  UNION ALL
  SELECT id, "offset", ts_us, {", ".join("NULL" for _ in attrs)}, true FROM live WHERE NOT has_after
),
b AS (SELECT *, lead(ts_us) OVER (PARTITION BY id ORDER BY "offset") AS next_us FROM ev)
SELECT id AS {out_key},
       CAST(row_number() OVER (PARTITION BY id ORDER BY "offset") AS INTEGER) AS version,
       {", ".join(out_cols)}, make_timestamp(ts_us) AS valid_from, make_timestamp(next_us) AS valid_to
FROM b WHERE NOT is_del
"""


SUPPLIER_NAME_HISTORY = SUPPLIER_EVENTS + _history(
    "supplier_changes", ["name"], "supplier_id", ["name"])
SOCK_PRICE_HISTORY = SOCK_EVENTS + _history(
    "sock_changes", ["price", "type", "supplier_id"], "sock_id", ["price", "type"])

TABLE_SNAPSHOT = BOTH_EVENTS + """
SELECT 'supplier' AS source_table, id, name, NULL::BIGINT AS price, NULL::VARCHAR AS type,
       NULL::VARCHAR AS supplier_id
FROM supplier_changes_events WHERE op = 'r' AND has_after
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1
UNION ALL
SELECT 'sock', id, NULL, price, type, supplier_id
FROM sock_changes_events WHERE op = 'r' AND has_after
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC) = 1
"""

# Sales together with the supplier change events.
_SALES_AND_SUPPLIERS = WELL_FORMED_SALES.rstrip() + "," + _change_events(
    "supplier_changes", {"name": "VARCHAR"})

_SUPPLIER_NAMES = """
names AS (
  SELECT id AS supplier_id, name FROM supplier_changes_events WHERE has_after
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

SUPPLIER_PROFIT = _SALES_AND_SUPPLIERS + "," + _SUPPLIER_NAMES + """
SELECT t.supplier_id, n.name, t.revenue, t.expense, t.profit
FROM (SELECT supplier_id, sum(revenue) AS revenue, sum(expense) AS expense,
             sum(profit) AS profit FROM facts GROUP BY supplier_id) t
LEFT JOIN names n USING (supplier_id)
"""

TOP_PROFIT_SUPPLIER = _SALES_AND_SUPPLIERS + "," + _SUPPLIER_NAMES + """
SELECT t.supplier_id, n.name, t.profit
FROM (SELECT supplier_id, sum(profit) AS profit FROM facts GROUP BY supplier_id
      ORDER BY profit DESC, supplier_id LIMIT 1) t
LEFT JOIN names n USING (supplier_id)
"""

SUPPLIER_SALE_INTERVAL_JOIN = _SALES_AND_SUPPLIERS + """
SELECT s."partition" AS sale_partition, s."offset" AS sale_offset,
       c."partition" AS change_partition, c."offset" AS change_offset,
       s.supplier_id, c.name, s.ts AS sale_ts, c.ts AS change_ts
FROM facts s JOIN supplier_changes_events c
  ON c.has_after AND c.id = s.supplier_id AND abs(s.ts_us - c.ts_us) <= 30000000
"""

RUNNING_SUPPLIER_PROFIT = WELL_FORMED_SALES + """
SELECT "partition", "offset", supplier_id,
       sum(profit) OVER (PARTITION BY supplier_id ORDER BY ts_us, "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_profit
FROM facts
"""

RUNNING_SOCK_TOTALS = WELL_FORMED_SALES + """
SELECT "partition", "offset", sock_id,
       sum(revenue) OVER w AS running_revenue, sum(expense) OVER w AS running_expense,
       sum(profit) OVER w AS running_profit
FROM facts
WINDOW w AS (PARTITION BY sock_id ORDER BY ts_us, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TOP_PROFIT_SUPPLIER_AS_CODED = _SALES_AND_SUPPLIERS + """
, running AS (
  SELECT *, sum(profit) OVER (PARTITION BY supplier_id ORDER BY ts_us, "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM facts
)
SELECT c.name, s.run AS profit
FROM running s JOIN supplier_changes_events c
  ON c.has_after AND c.id = s.supplier_id AND abs(s.ts_us - c.ts_us) <= 30000000
ORDER BY s.ts_us DESC, s."partition" DESC, s."offset" DESC,
         c.ts_us DESC, c."partition" DESC, c."offset" DESC
LIMIT 1
"""

ORPHAN_SALES = WELL_FORMED_SALES.rstrip() + "," + _change_events(
    "supplier_changes", {"name": "VARCHAR"}) + "," + _change_events(
    "sock_changes", {"price": "BIGINT", "type": "VARCHAR", "supplier_id": "VARCHAR"}) + f"""
, socks AS (SELECT id FROM ({_CURRENT.format(t="sock_changes")}) WHERE has_after),
sups AS (SELECT id FROM ({_CURRENT.format(t="supplier_changes")}) WHERE has_after),
flagged AS (
  SELECT f.*, k.id IS NULL AS no_sock, s.id IS NULL AS no_sup
  FROM facts f LEFT JOIN socks k ON k.id = f.sock_id LEFT JOIN sups s ON s.id = f.supplier_id
)
SELECT "partition", "offset", sale_id, sock_id, supplier_id,
       CASE WHEN no_sock AND no_sup THEN 'both' WHEN no_sock THEN 'sock' ELSE 'supplier' END AS missing
FROM flagged WHERE no_sock OR no_sup
"""

_SOCK_VERSIONS = _history("sock_changes", ["price", "type", "supplier_id"], "sock_id",
                         ["price", "type"]).replace("\nSELECT id AS sock_id,",
                                                    "\n, hist AS (SELECT id AS sock_id,", 1)

SNAPSHOT_PRICE_MISMATCH = (
    WELL_FORMED_SALES.rstrip() + ","
    + _change_events("sock_changes", {"price": "BIGINT", "type": "VARCHAR", "supplier_id": "VARCHAR"})
    + _SOCK_VERSIONS.rstrip() + """)
, matched AS (
  SELECT f."partition", f."offset", f.sock_id, f.unit_cost AS sale_price, h.price AS table_price,
         h.version
  FROM facts f LEFT JOIN hist h
    ON h.sock_id = f.sock_id AND h.valid_from <= f.ts AND (h.valid_to IS NULL OR f.ts < h.valid_to)
  QUALIFY row_number() OVER (PARTITION BY f."partition", f."offset" ORDER BY h.version DESC NULLS LAST) = 1
)
SELECT "partition", "offset", sock_id, sale_price, table_price FROM matched
WHERE version IS NULL OR (table_price IS NOT NULL AND table_price <> sale_price)
""")

DUPLICATE_SALE_DELIVERIES = WELL_FORMED_SALES + """
SELECT sale_id, count(*) AS deliveries, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT (sock_id, unit_cost, type, supplier_id, customer_name, price_per_pair,
                       quantity)) = 1 AS same_content
FROM facts GROUP BY sale_id HAVING count(*) > 1
"""

# ------------------------------------------------------------------ orders

ORDER_PAYLOADS = """
WITH om AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", epoch_us("timestamp") AS ts_us, value
  FROM order_messages
),
oj AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j FROM om
),
pay AS (
  SELECT topic, "partition", "offset", ts_us, make_timestamp(ts_us) AS ts,
         CASE WHEN json_type(j, '$.schema.name') = 'VARCHAR' THEN j->'schema'->>'name' END AS schema_name,
         CASE WHEN json_type(j, '$.payload.id') = 'VARCHAR' THEN j->'payload'->>'id' END AS id,
         CASE WHEN topic = 'sock' AND json_type(j, '$.payload.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(j->'payload'->>'price' AS DOUBLE) END AS price,
         CASE WHEN topic = 'sock' AND json_type(j, '$.payload.type') = 'VARCHAR' THEN j->'payload'->>'type' END AS type,
         CASE WHEN topic = 'sock' AND json_type(j, '$.payload.supplier_id') = 'VARCHAR' THEN j->'payload'->>'supplier_id' END AS supplier_id,
         CASE WHEN topic = 'purchase' AND json_type(j, '$.payload.sock_id') = 'VARCHAR' THEN j->'payload'->>'sock_id' END AS sock_id,
         CASE WHEN topic = 'purchase' AND json_type(j, '$.payload.quantity') IN ('BIGINT', 'UBIGINT')
              THEN CAST(j->'payload'->>'quantity' AS BIGINT) END AS quantity,
         COALESCE(json_type(j, '$.payload.quantity'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL') AS quantity_ok
  FROM oj WHERE j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT'
),
socks AS (
  SELECT id, CAST(round_even(price, 0) AS BIGINT) AS price, type, supplier_id FROM pay
  WHERE topic = 'sock' AND id IS NOT NULL AND supplier_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_us DESC, "partition" DESC, "offset" DESC) = 1
),
purchases AS (
  SELECT id, sock_id, quantity FROM pay
  WHERE topic = 'purchase' AND id IS NOT NULL AND sock_id IS NOT NULL AND quantity_ok
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_us DESC, "partition" DESC, "offset" DESC) = 1
),
costs AS (
  SELECT p.id AS purchase_id, p.sock_id, s.type, s.price, COALESCE(p.quantity, 0) AS quantity,
         s.price * COALESCE(p.quantity, 0) AS cost, s.supplier_id
  FROM purchases p JOIN socks s ON s.id = p.sock_id
)
"""

INGEST_ORDER_PAYLOADS = ORDER_PAYLOADS + """
SELECT topic, "partition", "offset", ts, schema_name, id, price, type, supplier_id, sock_id, quantity
FROM pay
"""
LOAD_SOCKS = ORDER_PAYLOADS + "SELECT id, price, type, supplier_id FROM socks"
LOAD_PURCHASES = ORDER_PAYLOADS + "SELECT id, sock_id, quantity FROM purchases"
PURCHASE_COSTS = ORDER_PAYLOADS + """
SELECT purchase_id, sock_id, type, price, quantity, cost FROM costs
"""
AVG_PURCHASE_SPEND_BY_TYPE = ORDER_PAYLOADS + """
SELECT type, avg(cost) AS avg_spend FROM costs WHERE price IS NOT NULL GROUP BY type
"""
AVG_PURCHASE_SPEND = ORDER_PAYLOADS + """
SELECT avg(cost) AS avg_spend FROM costs WHERE price IS NOT NULL HAVING count(*) > 0
"""

_SALES_WITH_ORDERS = WELL_FORMED_SALES.rstrip() + "," + ORDER_PAYLOADS.strip()[len("WITH"):]

PURCHASE_SPEND_BY_SUPPLIER = _SALES_WITH_ORDERS + """
, b AS (SELECT supplier_id, CAST(sum(cost) AS DOUBLE) AS purchased FROM costs GROUP BY supplier_id),
s AS (SELECT supplier_id, sum(expense) AS sold_cost FROM facts GROUP BY supplier_id)
SELECT COALESCE(b.supplier_id, s.supplier_id) AS supplier_id, COALESCE(purchased, 0.0) AS purchased,
       COALESCE(sold_cost, 0.0) AS sold_cost
FROM b FULL JOIN s ON b.supplier_id = s.supplier_id
"""

STOCK_ON_HAND = _SALES_WITH_ORDERS + """
, once AS (
  SELECT sock_id, quantity FROM facts
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ts_us DESC, "partition" DESC, "offset" DESC) = 1
),
b AS (SELECT sock_id, sum(COALESCE(quantity, 0)) AS bought FROM purchases GROUP BY sock_id),
s AS (SELECT sock_id, sum(quantity) AS sold FROM once GROUP BY sock_id)
SELECT COALESCE(b.sock_id, s.sock_id) AS sock_id, COALESCE(bought, 0) AS bought,
       COALESCE(sold, 0) AS sold, COALESCE(bought, 0) - COALESCE(sold, 0) AS on_hand
FROM b FULL JOIN s ON b.sock_id = s.sock_id
"""

PERSIST_SALES = WELL_FORMED_SALES + """
, parsedvals AS (
  SELECT "partition", "offset", CAST(j->>'price_per_pair' AS DECIMAL(38, 18)) AS ppp
  FROM parsed WHERE j IS NOT NULL
)
SELECT f.sale_id AS id, f.sock_id, f.customer_name, v.ppp AS price_per_pair, f.quantity
FROM facts f JOIN parsedvals v USING ("partition", "offset")
QUALIFY row_number() OVER (PARTITION BY f.sale_id ORDER BY f.ts_us DESC, f."partition" DESC, f."offset" DESC) = 1
"""

STREAM_TOTALS = WELL_FORMED_SALES + """
SELECT sum(revenue) AS revenue, sum(expense) AS expense, sum(profit) AS profit
FROM facts HAVING count(*) > 0
"""

STREAM_SOCK_TOTALS = WELL_FORMED_SALES + """
SELECT sock_id, sum(revenue) AS revenue, sum(expense) AS expense, sum(profit) AS profit
FROM facts GROUP BY sock_id
"""

SELL_THROUGH_BY_SOCK = _SALES_WITH_ORDERS + """
, buys AS (
  SELECT sock_id, quantity, ts FROM pay
  WHERE topic = 'purchase' AND id IS NOT NULL AND sock_id IS NOT NULL AND quantity_ok
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_us DESC, "partition" DESC, "offset" DESC) = 1
),
once AS (
  SELECT sock_id, quantity, ts FROM facts
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ts_us DESC, "partition" DESC, "offset" DESC) = 1
),
b AS (SELECT sock_id, sum(COALESCE(quantity, 0)) AS bought, min(ts) AS first_purchase_ts FROM buys GROUP BY sock_id),
s AS (SELECT sock_id, sum(quantity) AS sold, max(ts) AS last_sale_ts FROM once GROUP BY sock_id)
SELECT COALESCE(b.sock_id, s.sock_id) AS sock_id, COALESCE(bought, 0) AS bought,
       COALESCE(sold, 0) AS sold,
       CASE WHEN COALESCE(bought, 0) > 0 THEN COALESCE(sold, 0) / COALESCE(bought, 0) END AS sell_through,
       first_purchase_ts, last_sale_ts
FROM b FULL JOIN s ON b.sock_id = s.sock_id
"""

RECONCILE_SOCK_TABLE = f"""
SELECT coalesce(a.id, b.id) AS sock_id,
       CASE WHEN b.id IS NULL THEN 'not_stored' WHEN a.id IS NULL THEN 'not_sent' ELSE 'differs' END AS problem,
       a.price AS sent_price, b.price AS stored_price, a.type AS sent_type, b.type AS stored_type,
       a.supplier_id AS sent_supplier_id, b.supplier_id AS stored_supplier_id
FROM ({LOAD_SOCKS}) a FULL JOIN ({LIST_SOCKS}) b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.price IS DISTINCT FROM b.price OR a.type IS DISTINCT FROM b.type
   OR a.supplier_id IS DISTINCT FROM b.supplier_id
"""
