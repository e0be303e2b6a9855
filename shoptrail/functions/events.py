"""Standard event names and event-level column expressions that do not require parsing the payload."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, substring_index, to_date, when

from shoptrail.functions.times import scheduled_run_time

# Standard event names, in funnel order.
PAGE_VIEW = "page_viewed"
EMAIL_SIGNUP = "email_filled_on_popup"
ADD_TO_CART = "product_added_to_cart"
CHECKOUT_START = "checkout_started"
PURCHASE = "checkout_completed"
STANDARD_EVENTS = (PAGE_VIEW, EMAIL_SIGNUP, ADD_TO_CART, CHECKOUT_START, PURCHASE)

CLIENT_COLUMN = "unified_client"


def is_event(name: str) -> Column:
    """Return whether `event_name` matches `name` exactly. Never null."""
    return col("event_name").eqNullSafe(name)


def unified_client() -> Column:
    """Return the browser id from the legacy `client_id` column, falling back to the newer `clientid`."""
    return coalesce("client_id", "clientid")


def is_traceable() -> Column:
    """Return whether the event has both a client id and a timestamp."""
    return col(CLIENT_COLUMN).isNotNull() & col("ts").isNotNull()


def is_late() -> Column:
    """Return whether the event was loaded after the scheduled start of the daily run for its event date."""
    return col("loaded_at") > scheduled_run_time(to_date("ts"))


def viewed_page() -> Column:
    """Return a page view's URL without the query string and fragment, or null for other events."""
    return when(
        is_event(PAGE_VIEW),
        substring_index(substring_index("page_url", "?", 1), "#", 1),
    )
