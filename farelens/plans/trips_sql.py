"""DuckDB SQL equivalents of the `trips` queries."""

from farelens.plans.shared_sql import FLIGHT, IN_HORIZON, NOW, QUOTES, SERIES, TODAY

_FARES = f"""on_sale AS (
    SELECT * FROM price_log
    QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY {SERIES}) AND isfinite(price) AND price > 0
), all_fares AS (SELECT {FLIGHT}, min(price) AS price FROM on_sale GROUP BY ALL),
fares AS (SELECT * FROM all_fares WHERE {IN_HORIZON})"""

FARE_CALENDAR = f"""
WITH {_FARES},
calendar AS (SELECT DISTINCT origin, destination, {TODAY} + unnest(range(21))::INT AS flight_date FROM watched_routes),
checked AS (SELECT DISTINCT {FLIGHT}, true AS checked FROM price_log),
best AS (
    SELECT * FROM on_sale QUALIFY row_number() OVER (PARTITION BY {FLIGHT} ORDER BY price, timestamp_utc, row_seq) = 1
)
SELECT {FLIGHT},
       CASE WHEN price IS NOT NULL THEN 'priced' WHEN checked THEN 'unavailable' ELSE 'unchecked' END AS status,
       price, site, airline, timestamp_utc AS seen_at
FROM calendar LEFT JOIN checked USING ({FLIGHT}) LEFT JOIN best USING ({FLIGHT})
"""

FLEXIBLE_DATE_SAVINGS = f"""
WITH {_FARES}
SELECT f.*, o.flight_date AS best_date, o.price AS best_price, f.price - o.price AS saving
FROM fares f JOIN fares o USING (origin, destination) WHERE abs(o.flight_date - f.flight_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, f.flight_date ORDER BY o.price, abs(o.flight_date - f.flight_date), o.flight_date
) = 1
"""

BACKUP_ROUTE_SAVINGS = f"""
WITH {_FARES},
listed AS (SELECT *, first(destination) OVER (PARTITION BY origin ORDER BY priority) AS main FROM watched_routes)
SELECT b.origin, b.flight_date, main AS main_destination, m.price AS main_price,
       b.destination AS backup_destination, b.price AS backup_price, m.price - b.price AS saving
FROM fares b JOIN listed USING (origin, destination)
LEFT JOIN fares m ON (m.origin, m.destination, m.flight_date) = (b.origin, main, b.flight_date)
WHERE b.destination != main
QUALIFY row_number() OVER (PARTITION BY b.origin, b.flight_date ORDER BY b.price, priority) = 1
"""

ROUND_TRIP_FARES = f"""
WITH {_FARES}
SELECT o.origin, o.destination, o.flight_date, o.price AS out_price,
       first(r.flight_date ORDER BY r.price, r.flight_date) AS return_date, min(r.price) AS return_price,
       min(o.price + r.price) AS total_price, count(*) AS return_options
FROM fares o JOIN all_fares r ON r.origin = o.destination AND r.destination = o.origin
WHERE r.flight_date - o.flight_date BETWEEN 2 AND 14 GROUP BY ALL
"""

TOP_PRICE_FALLS = f"""
WITH {QUOTES}, falls AS (
    SELECT {SERIES}, arg_max(price, timestamp_utc) FILTER (timestamp_utc <= {NOW} - INTERVAL 24 HOUR) AS old_price,
           arg_max(price, timestamp_utc) FILTER (timestamp_utc > {NOW} - INTERVAL 24 HOUR) AS price
    FROM quotes WHERE flight_date >= {TODAY} AND timestamp_utc <= {NOW} GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY price / old_price, {SERIES}))::INT AS position, *,
       (1 - price / old_price) * 100 AS fall_pct
FROM falls WHERE price < old_price QUALIFY position <= 100
"""

CHEAPEST_CONNECTIONS = f"""
WITH RECURSIVE {_FARES}, home AS (SELECT arg_min(origin, priority) AS airport FROM watched_routes),
journeys AS (
    SELECT destination, price AS total_price, 1 AS legs, flight_date AS arrival_date
    FROM fares WHERE origin = (FROM home)
    UNION ALL
    SELECT f.destination, min(total_price + price), legs + 1, flight_date
    FROM journeys j JOIN fares f ON f.origin = j.destination AND flight_date > arrival_date GROUP BY ALL
)
SELECT *, min(if(legs = 1, total_price, NULL)) OVER (PARTITION BY destination) AS direct_price
FROM journeys WHERE destination != (FROM home)
QUALIFY row_number() OVER (PARTITION BY destination ORDER BY total_price, legs, arrival_date) = 1
"""
