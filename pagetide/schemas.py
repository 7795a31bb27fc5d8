"""Input table schemas. All timestamps are timezone-naive and represent UTC."""

PAGE = (
    "page_id bigint, event_id string, user_id bigint, domain string, title string, "
    "user_name string, is_bot boolean, created_at timestamp_ntz, event_hour timestamp_ntz"
)
PAGE_COLUMNS = tuple(column.split()[0] for column in PAGE.split(", "))

# The key excludes the domain, so pages with the same ID and creation time overwrite each other.
PAGE_KEY = ("page_id", "created_at", "event_hour")
SITE_PAGE_KEY = (*PAGE_KEY, "domain")
PAGE_ORDER = ("created_at", "page_id")
PAGE_VALUES = ("domain", "event_id", "is_bot", "title", "user_id", "user_name")

LOG_POSITION = "log_partition bigint, log_offset bigint, logged_at timestamp_ntz"
LOG_ORDER = ("logged_at", "log_partition", "log_offset")

WINDOW = "time_start timestamp_ntz, time_end timestamp_ntz"
WINDOW_BOUNDS = ("time_start", "time_end")

PAGE_ROWS = f"write_id bigint, batch_id bigint, written_at timestamp_ntz, {PAGE}"
LOG_RECORDS = f"{LOG_POSITION}, payload binary, topic string"
FEED_LINES = (
    "line_id bigint, connection_id bigint, received_at timestamp_ntz, line_text string"
)
API_REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, user_id bigint, "
    "domain string, page_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"
)
HOURLY_STATS = "hour_bucket timestamp_ntz, domain string, page_count bigint"
BOT_STATS = f"{WINDOW}, domain string, created_by_bots bigint"
TOP_USERS = f"{WINDOW}, user_id bigint, user_name string, page_count bigint, page_titles array<string>"
# Each top user is stored as one summary row plus one row per title, all with the same key.
TOP_USER_ROWS = (
    f"{WINDOW}, user_id bigint, user_rank bigint, user_name string, page_count bigint, "
    "page_titles array<string>, title string"
)
REPORT_TRIGGERS = "trigger_id bigint, fired_at timestamp_ntz, cause string"

INPUT_TABLES = {
    "page_rows": PAGE_ROWS,
    "log_records": LOG_RECORDS,
    "feed_lines": FEED_LINES,
    "api_requests": API_REQUESTS,
    "stored_hourly_stats": HOURLY_STATS,
    "stored_bot_stats": BOT_STATS,
    "stored_top_users": TOP_USERS,
    "report_triggers": REPORT_TRIGGERS,
}
