"""DuckDB SQL equivalents of the `steps` queries."""

from farelens.plans.alerts_sql import (
    BUY_SIGNALS,
    CHECKS,
    OPENING_BASELINES,
    SERIES_FEATURES,
)
from farelens.plans.analysis_sql import ANALYSIS_REPORT
from farelens.plans.collection_sql import INGEST_PAGES, PAGE_ROWS, PLAN_SEARCHES
from farelens.plans.digests_sql import (
    CHEAPEST_BY_ROUTE,
    FLIGHT_TREND_FLOOR,
    ROUTE_MEDIAN,
    WEEKDAY_MEAN,
)
from farelens.plans.shared_sql import (
    CHECK,
    FLIGHT,
    IN_HORIZON,
    NOW,
    OFFERS,
    SERIES,
    TODAY,
    lead_hours,
)
from farelens.plans.upkeep_sql import CSV_RECORDS

DATE_SPINE = f"""
SELECT priority, origin, destination, {TODAY} + unnest(range(31))::INT AS flight_date FROM watched_routes
"""

SEARCH_GRID = f"""
SELECT position, priority, {SERIES}, url_template FROM ({PLAN_SEARCHES}) JOIN site_rules USING (site) WHERE NOT same_day
"""

SEARCH_URLS = (
    f"SELECT position, jalali_date, url FROM ({PLAN_SEARCHES}) WHERE NOT same_day"
)

PAGE_RULES = """
SELECT DISTINCT search_seq, site, price_selector, airline_selector, currency,
       coalesce(error, if(price_selector IS NULL, 'no rule for this site', NULL)) AS error
FROM search_pages LEFT JOIN site_rules USING (site)
"""

PAGE_EXTRACT = f"""
WITH {PAGE_ROWS}
SELECT search_seq, coalesce(list(text ORDER BY position) FILTER (role = 'price'), []) AS prices,
       coalesce(list(text ORDER BY position) FILTER (role = 'airline'), []) AS airlines
FROM searches LEFT JOIN texts USING (search_seq) WHERE worked GROUP BY search_seq
"""

OFFER_PAIRING = f"""
WITH {PAGE_ROWS}
SELECT search_seq, timestamp_utc, {SERIES}, position, airline, price_text, currency, notes FROM raw_offers
"""

OFFER_NORMALIZE = f"SELECT * FROM ({INGEST_PAGES}) WHERE position > 0"

EMPTY_SEARCHES = f"SELECT search_seq, timestamp_utc, {SERIES} FROM ({INGEST_PAGES}) WHERE position = 0"

LOG_APPEND = f"""
SELECT * EXCLUDE (row_seq) FROM price_log UNION ALL SELECT * EXCLUDE (search_seq, position) FROM ({INGEST_PAGES})
"""

LOG_SCAN = f"WITH {CSV_RECORDS} SELECT * FROM valid"

PRICED_ROWS = "SELECT * FROM price_log WHERE isfinite(price)"

NO_RESULT_EVENTS = f"SELECT row_seq, {CHECK} FROM price_log WHERE notes = 'no_results'"

HORIZON_FILTER = f"SELECT * FROM price_log WHERE isfinite(price) AND {IN_HORIZON}"

LEAD_TIME = f"SELECT *, origin || '->' || destination AS route, {lead_hours()} AS hours_to_departure FROM price_log"

CHECK_MIN_PRICE = f"SELECT {CHECK}, min(price) AS price FROM price_log WHERE isfinite(price) GROUP BY ALL"

BEST_KNOWN_PRICE = f"""
SELECT {SERIES}, min(price) AS best_price, first(timestamp_utc ORDER BY price, timestamp_utc) AS first_seen
FROM price_log WHERE isfinite(price) GROUP BY ALL
"""

PRIOR_BEST = f"WITH {OFFERS}, {CHECKS}, {OPENING_BASELINES} SELECT * FROM openings"

TOUCHED_KEYS = f"""
SELECT DISTINCT {SERIES} FROM price_log
WHERE isfinite(price) AND price != 0 AND timestamp_utc >= {NOW} - INTERVAL 24 HOUR
"""

BATCH_HISTORY = (
    f"SELECT * FROM ({CHECK_MIN_PRICE}) SEMI JOIN ({TOUCHED_KEYS}) USING ({SERIES})"
)

FIRST_OFFER = f"""
SELECT {CHECK}, row_seq, airline, currency FROM price_log WHERE isfinite(price) AND price != 0
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY {CHECK})
"""

BUY_FLAT = (
    f"SELECT {CHECK}, price, min6, max6, mean6 FROM ({SERIES_FEATURES}) WHERE flat"
)

BUY_TICK_UP = (
    f"SELECT {CHECK}, price, previous_price, low FROM ({SERIES_FEATURES}) WHERE tick_up"
)

BUY_URGENCY = (
    f"SELECT {CHECK}, price, low, days_out FROM ({SERIES_FEATURES}) WHERE urgency"
)

SIGNAL_DEDUP = f"SELECT {CHECK}, price FROM ({BUY_SIGNALS})"

BEST_FLIGHT_HISTORY = f"""
SELECT * EXCLUDE (notes) FROM price_log SEMI JOIN ({CHEAPEST_BY_ROUTE}) USING ({FLIGHT}) WHERE isfinite(price)
"""

PRICE_TREND = f"SELECT {FLIGHT}, checks, trend FROM ({FLIGHT_TREND_FLOOR})"

PRICE_FLOOR = f"SELECT * EXCLUDE (last_price, trend) FROM ({FLIGHT_TREND_FLOOR})"

PRICE_SUMMARY = (
    f"SELECT * EXCLUDE (no_results_hours) FROM ({ANALYSIS_REPORT}) WHERE offers > 0"
)

NO_RESULTS_LEAD = f"""
SELECT {SERIES}, route, no_results_hours FROM ({ANALYSIS_REPORT}) WHERE no_results_hours IS NOT NULL
"""

RANKED_REPORTS = f"""
SELECT *, row_number() OVER (PARTITION BY report ORDER BY measure, subject) AS position FROM (
    SELECT 'min_price' AS report, concat_ws(' ', {SERIES}) AS subject, min_price AS measure FROM ({PRICE_SUMMARY})
    UNION ALL SELECT 'no_results_hours', concat_ws(' ', {SERIES}), no_results_hours FROM ({NO_RESULTS_LEAD})
    UNION ALL SELECT 'median_price', origin || ' ' || destination, median_price FROM ({ROUTE_MEDIAN})
    UNION ALL SELECT 'mean_price', weekday, mean_price FROM ({WEEKDAY_MEAN})
)
"""
