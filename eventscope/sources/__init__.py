"""Readers for the raw and typed inputs, and writers for the outputs."""

from eventscope.sources.clickstream import parse_clickstream_lines, clickstream_good, clickstream_bad
from eventscope.sources.access_log import parse_access_log_lines, access_log_good, access_log_bad
from eventscope.sources.tables import (
    USER_ACTIONS_SCHEMA,
    LINES_SCHEMA,
    LOGIN_EVENTS_SCHEMA,
    ORDER_EVENTS_SCHEMA,
    read_table,
    read_user_actions,
    read_lines,
    read_login_events,
    read_order_events,
)

__all__ = [
    "parse_clickstream_lines",
    "clickstream_good",
    "clickstream_bad",
    "parse_access_log_lines",
    "access_log_good",
    "access_log_bad",
    "USER_ACTIONS_SCHEMA",
    "LINES_SCHEMA",
    "LOGIN_EVENTS_SCHEMA",
    "ORDER_EVENTS_SCHEMA",
    "read_table",
    "read_user_actions",
    "read_lines",
    "read_login_events",
    "read_order_events",
]
