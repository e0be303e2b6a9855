"""Staged and clean rules for deriving an event's marketing channel from its payload, URL and referrer."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, when

DIRECT = "direct"

# Tracking query parameters: the traffic source and ad network click ids.
SOURCE_PARAMETER = "utm_source"
CLICK_ID_PARAMETERS = ("gclid", "irclickid", "sfdr_ptcid")

_TRACKING_PARAMETER_PATTERN = "|".join((SOURCE_PARAMETER, *CLICK_ID_PARAMETERS))


def is_marketing() -> Column:
    """Return whether a labelled event has a non-direct channel."""
    return col("channel") != DIRECT


def _null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def staged_channel(payload_source: Column, url: Column, referrer: Column) -> Column:
    """Derive the channel used in the staging, session and attribution tables.

    Precedence: payload source, value of the first tracking parameter in `url?referrer`, referrer host,
    then direct. Values are not cleaned: a raw click id can become the channel, and a parameter value
    at the very end of the URL also captures the '?' separator and the referrer.
    """
    url_and_referrer = concat(url, lit("?"), coalesce(referrer, lit("")))
    tracking_value = regexp_extract(
        url_and_referrer, f"[?&](?:{_TRACKING_PARAMETER_PATTERN})=([^&]+)", 1
    )
    host = regexp_extract(referrer, "://([^/]*)", 1)
    return coalesce(
        payload_source,
        when(url_and_referrer.contains("="), _null_if_empty(tracking_value)),
        _null_if_empty(host),
        lit(DIRECT),
    )


def _extract_tracking_source(url: Column) -> Column:
    """Extract the source from the first tracking parameter: its value for `utm_source`, its name for a click id."""
    pattern = f"[?&]({_TRACKING_PARAMETER_PATTERN})=([^&#]+)"
    name = regexp_extract(url, pattern, 1)
    value = regexp_extract(url, pattern, 2)
    return when(
        url.contains("="), when(name == SOURCE_PARAMETER, value).when(name != "", name)
    )


def _extract_host(url: Column) -> Column:
    return regexp_extract(url, "://([^/?#]*)", 1)


def _clean_channel_candidates(
    payload_source: Column, url: Column, referrer: Column
) -> list[Column]:
    is_external = referrer.isNotNull() & ~_extract_host(referrer).eqNullSafe(
        _extract_host(url)
    )
    return [
        _null_if_empty(payload_source),
        _extract_tracking_source(url),
        _extract_tracking_source(referrer),
        when(is_external, _null_if_empty(_extract_host(referrer))),
        lit(DIRECT),
    ]


def clean_channel(payload_source: Column, url: Column, referrer: Column) -> Column:
    """Derive the reporting channel, which excludes raw click ids, appended referrers and self-referrals.

    Returns the first non-empty value of: payload source, URL tracking parameter, referrer tracking
    parameter, external referrer host, direct.
    """
    return coalesce(*_clean_channel_candidates(payload_source, url, referrer))


def clean_channel_step(payload_source: Column, url: Column, referrer: Column) -> Column:
    """Return the number (1 to 5) of the `clean_channel` step that determined the channel."""
    candidates = enumerate(
        _clean_channel_candidates(payload_source, url, referrer), start=1
    )
    return coalesce(
        *(when(candidate.isNotNull(), step) for step, candidate in candidates)
    )
