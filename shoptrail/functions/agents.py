"""Device classification and bot detection based on the user agent."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

# Matched as case-insensitive substrings of the user agent.
MOBILE_KEYWORDS = ("mobile", "android", "iphone")
TABLET_KEYWORDS = ("ipad", "tablet")
BOT_KEYWORDS = ("bot", "crawler", "spider", "googlebot", "ahrefs")
MONITORED_BOT_KEYWORDS = ("bot", "crawler", "googlebot", "ahrefs")

DEVICES = ("mobile", "tablet", "desktop")


def _user_agent_contains_any(keywords: Sequence[str]) -> Column:
    user_agent = lower(coalesce("user_agent", lit("")))
    return reduce(or_, (user_agent.contains(keyword) for keyword in keywords))


def device() -> Column:
    """Classify the user agent as one of `DEVICES`.

    Mobile is checked first, so Android tablets count as mobile. A missing user agent defaults to desktop.
    """
    return (
        when(_user_agent_contains_any(MOBILE_KEYWORDS), "mobile")
        .when(_user_agent_contains_any(TABLET_KEYWORDS), "tablet")
        .otherwise("desktop")
    )


def is_bot() -> Column:
    """Return whether the user agent contains a bot keyword. Never null."""
    return _user_agent_contains_any(BOT_KEYWORDS)


def is_monitored_bot() -> Column:
    """Return whether the user agent matches the health log's narrower bot rule, which omits "spider". Never null."""
    return _user_agent_contains_any(MONITORED_BOT_KEYWORDS)
