"""Synthetic traffic definitions: value generators for the leaf fields, and traffic size presets."""

from dataclasses import dataclass

from clickloom.functions.draws import (
    BackdatedTimestamp,
    Choice,
    HexId,
    UniformInteger,
    ListOf,
    MacAddress,
    UniformReal,
    ValueGenerator,
    Template,
    check_bounds,
)

# String and timing constants for generated events.
USER_PREFIX = "user"
SCREEN_PREFIX = "Page_"
INTERACTION_TYPE = "userInteraction"
STEP_SECONDS = 10
DWELL_SECONDS = 5
MIN_EVENTS = 3
MAX_EVENTS = 8

# SQL expression for the label that identifies a user in events.
USER_LABEL_SQL = f"concat('{USER_PREFIX}', user_no)"

# Value generators for the wire format's fields, in serialization order. Used for both generation and validation.
# The generators read the base_time, screens and nav_no columns.
RECIPES: dict[str, ValueGenerator] = {
    "project_id": HexId("proj-"),
    "project_name": Template("Project_{}", [UniformInteger(1, 100)]),
    "app_version": Template(
        "{}.{}.{}", [UniformInteger(1, 5), UniformInteger(0, 9), UniformInteger(0, 9)]
    ),
    "api_version": Template("{}.{}", [UniformInteger(1, 5), UniformInteger(0, 9)]),
    "app_installed_time": BackdatedTimestamp("base_time", UniformInteger(10000, 50000)),
    "mac_address": MacAddress(),
    "device_model": Template("Device_{}", [UniformInteger(100, 999)]),
    "last_update_time": BackdatedTimestamp("base_time", UniformInteger(1000, 5000)),
    "manufacturer": Choice(["Apple", "Samsung", "Google", "OnePlus"]),
    "system_name": Choice(["iOS", "Android"]),
    "system_version": Template("{}.{}", [UniformInteger(9, 16), UniformInteger(0, 9)]),
    "previous_screen_name": Template(
        SCREEN_PREFIX + "{}", [UniformInteger(1, "screens")]
    ),
    "current_screen_name": Template(
        SCREEN_PREFIX + "{}", [UniformInteger(1, "screens")]
    ),
    "nav_id": HexId("nav-"),
    "nav_type": Choice(["menu", "button", "swipe"]),
    "session_id": HexId("session-"),
    "event_id": HexId("event-"),
    "event_type": Choice(["click", "view", "scroll"]),
    "test_id": HexId("test-"),
    "gh_type": Choice([INTERACTION_TYPE]),
    "gh_sub_type": Choice(["navigation", "gesture", "tap"]),
    "payload_type": Choice(["video", "article", "image"]),
    "category": Choice(["news", "sports", "entertainment"]),
    "title": Template("Title_{}", [UniformInteger(1, 100)]),
    "description": Template("Description for event {}", ["nav_no + 1L"]),
    "tags": ListOf(Template("tag{}", [UniformInteger(1, 5)]), 1, 3),
    "url": HexId("https://example.com/resource/"),
    "media_format": Choice(["mp4", "jpg", "png"]),
    "media_language": Choice(["en", "fr", "es"]),
    "media_size": UniformInteger(500, 5000),
    "rating": UniformReal(1, 5, places=1),
    "latitude": UniformReal(-90, 90, places=6),
    "longitude": UniformReal(-180, 180, places=6),
}


def get_recipes(*names: str) -> dict[str, ValueGenerator]:
    """Return the value generators for the named leaf fields, in the order given."""
    return {name: RECIPES[name] for name in names}


@dataclass(frozen=True)
class TrafficPreset:
    """Traffic volume and send rate settings. ``users`` applies only when the caller provides no user table."""

    name: str
    users: int
    min_sessions: int
    max_sessions: int
    screens: int
    pause_ms: int
    min_events: int = MIN_EVENTS
    max_events: int = MAX_EVENTS

    def __post_init__(self) -> None:
        check_bounds(self.min_sessions, self.max_sessions)
        check_bounds(self.min_events, self.max_events)
        if (
            min(self.users, self.min_sessions, self.min_events, self.pause_ms) < 0
            or self.screens < 1
        ):
            raise ValueError(
                f"preset {self.name!r} needs a screen, and cannot have negative sizes"
            )

    @property
    def mean_user_events(self) -> float:
        """The expected number of events per user."""
        return (
            (self.min_sessions + self.max_sessions)
            * (self.min_events + self.max_events)
            / 4
        )


# Built-in traffic presets.
WIDE = TrafficPreset(
    "wide", users=50, min_sessions=5, max_sessions=10, screens=50, pause_ms=10
)
COMPACT = TrafficPreset(
    "compact", users=6, min_sessions=6, max_sessions=10, screens=8, pause_ms=100
)

PRESETS = {preset.name: preset for preset in (WIDE, COMPACT)}
