"""Polling configuration for the incident and weather feeds."""

from dataclasses import dataclass

# One initial attempt plus two retries.
MAX_ATTEMPTS = 3

# Placeholder for the API key in request URLs. Only the transport holds the real key.
KEY_PLACEHOLDER = "API_KEY"


@dataclass(frozen=True)
class Feed:
    """Configuration for a polled service. Use ``dataclasses.replace`` to set the real base URL or retry delay."""

    name: str
    base_url: str
    interval_seconds: int
    retry_wait_seconds: float
    needs_date_header: bool


INCIDENTS = Feed(
    name="incidents",
    base_url="https://roads.example",
    interval_seconds=300,
    retry_wait_seconds=120,
    needs_date_header=True,
)

WEATHER = Feed(
    name="weather",
    base_url="https://sky.example/forecast",
    interval_seconds=3600,
    retry_wait_seconds=300,
    needs_date_header=False,
)
