"""DuckDB SQL for the evaluation rows and ground-truth labels of the `predictions` queries."""

from farelens.plans.defaults import TRAINING_CUTOFF
from farelens.plans.shared_sql import ALL_CHECKS, DAILY_LOWS, QUOTES, SERIES, utc_day

_CUTOFF = f"DATE '{TRAINING_CUTOFF}'"

NEXT_DAY_LOWS = f"""
WITH {DAILY_LOWS}
SELECT {SERIES}, d.check_date, p.low AS previous_low, d.low AS actual_low
FROM daily_lows d JOIN daily_lows p USING ({SERIES}) WHERE p.check_date = d.check_date - 1 AND d.check_date >= {_CUTOFF}
"""

NEXT_LOWS = f"""
WITH {QUOTES}, {DAILY_LOWS},
closes AS (SELECT {SERIES}, {utc_day()} AS check_date, arg_max(price, timestamp_utc) AS price FROM quotes GROUP BY ALL)
SELECT c.*, min(low) AS next_low FROM closes c JOIN daily_lows d USING ({SERIES})
WHERE d.check_date - c.check_date BETWEEN 1 AND 3 AND c.check_date BETWEEN {_CUTOFF} AND {_CUTOFF} + 2 GROUP BY ALL
"""

PRICE_DROP_LABELS = (
    f"SELECT * EXCLUDE (next_low), next_low <= price * 0.95 AS fell FROM ({NEXT_LOWS})"
)

SELLOUT_LABELS = f"""
WITH {ALL_CHECKS}, closes AS (
    SELECT {SERIES}, {utc_day()} AS check_date, arg_max(price IS NULL, timestamp_utc) AS empty
    FROM all_checks GROUP BY ALL
)
SELECT {SERIES}, c.check_date, arg_max(n.empty, n.check_date) AS gone FROM closes c JOIN closes n USING ({SERIES})
WHERE NOT c.empty AND n.check_date - c.check_date IN (1, 2) AND c.check_date BETWEEN {_CUTOFF} AND {_CUTOFF} + 3
GROUP BY ALL
"""

DEPARTURE_CURVES = f"""
WITH {DAILY_LOWS}, lists AS (
    SELECT {SERIES}, list(low ORDER BY check_date) AS lows, sum(low) / 6 AS mean
    FROM daily_lows WHERE flight_date - check_date BETWEEN 0 AND 5 GROUP BY ALL
)
SELECT {SERIES}, [low / mean FOR low IN lows] AS curve FROM lists WHERE len(lows) = 6
"""
