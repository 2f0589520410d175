"""Key columns and schema definitions for the input tables."""

ROUTE_KEY = ["origin", "destination"]
FLIGHT_KEY = [*ROUTE_KEY, "flight_date"]
SERIES_KEY = ["site", *FLIGHT_KEY]
CHECK_KEY = [*SERIES_KEY, "timestamp_utc"]

# The nine columns that a collector logs, in the order of the CSV interchange format.
LOGGED_COLUMNS = ["timestamp_utc", *SERIES_KEY, "airline", "price", "currency", "notes"]
OFFER_COLUMNS = [
    "row_seq",
    "timestamp_utc",
    *SERIES_KEY,
    "airline",
    "price",
    "currency",
]

FLIGHT_SCHEMA_FIELDS = "origin string, destination string, flight_date date"
SERIES_SCHEMA_FIELDS = f"site string, {FLIGHT_SCHEMA_FIELDS}"
OFFER_SCHEMA_FIELDS = f"row_seq bigint, timestamp_utc timestamp, {SERIES_SCHEMA_FIELDS}, airline string, price double, currency string"

PRICE_LOG = f"{OFFER_SCHEMA_FIELDS}, notes string"
SEARCH_PAGES = f"search_seq bigint, timestamp_utc timestamp, same_day boolean, {SERIES_SCHEMA_FIELDS}, html string, error string"
SEARCH_ERRORS = (
    f"search_seq bigint, timestamp_utc timestamp, {SERIES_SCHEMA_FIELDS}, error string"
)
WATCHED_ROUTES = "priority bigint, origin string, destination string, label string"
SITE_RULES = (
    "site string, site_order bigint, url_template string, "
    "price_selector string, airline_selector string, currency string"
)
SENT_SIGNALS = f"{SERIES_SCHEMA_FIELDS}, last_sent_price double"
LOG_FILES = "file_id bigint, file_name string, content string"
STATE_FILES = "file_id bigint, saved_at timestamp, content string"
CHAT_UPDATES = "update_id bigint, received_at timestamp, payload string"

INPUT_TABLES = {
    "price_log": PRICE_LOG,
    "search_pages": SEARCH_PAGES,
    "later_pages": SEARCH_PAGES,
    "search_errors": SEARCH_ERRORS,
    "watched_routes": WATCHED_ROUTES,
    "site_rules": SITE_RULES,
    "sent_signals": SENT_SIGNALS,
    "log_files": LOG_FILES,
    "state_files": STATE_FILES,
    "chat_updates": CHAT_UPDATES,
}
