"""The wire-format schema: a nested event with 40 leaf fields."""

from collections.abc import Collection, Mapping
from typing import Any, NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = LongType()
REAL = DoubleType()
TEXT_LIST = ArrayType(StringType())


class Leaf(NamedTuple):
    """A leaf field of the event: its dotted path in the wire format, flat column name and data type."""

    path: str
    name: str
    data_type: DataType


# The leaf fields that collectors expect, in serialization order. Times are epoch seconds.
LEAVES = (
    Leaf("appInfo.projectId", "project_id", TEXT),
    Leaf("appInfo.projectName", "project_name", TEXT),
    Leaf("appInfo.versions.appVersion", "app_version", TEXT),
    Leaf("appInfo.versions.apiVersion", "api_version", TEXT),
    Leaf("appInfo.appInstalledTime", "app_installed_time", INTEGER),
    Leaf("deviceInformation.macAddress", "mac_address", TEXT),
    Leaf("deviceInformation.deviceModel", "device_model", TEXT),
    Leaf("deviceInformation.lastUpdateTime", "last_update_time", INTEGER),
    Leaf("deviceInformation.manufacturer", "manufacturer", TEXT),
    Leaf("deviceInformation.systemName", "system_name", TEXT),
    Leaf("deviceInformation.systemVersion", "system_version", TEXT),
    Leaf("navigation.previousScreenName", "previous_screen_name", TEXT),
    Leaf("navigation.currentScreenName", "current_screen_name", TEXT),
    Leaf("navigation.navigationParams.id", "nav_id", TEXT),
    Leaf("navigation.navigationParams.type", "nav_type", TEXT),
    Leaf("eventInformation.sessionId", "session_id", TEXT),
    Leaf("eventInformation.eventId", "event_id", TEXT),
    Leaf("eventInformation.eventData.eventType", "event_type", TEXT),
    Leaf("eventInformation.eventData.testId", "test_id", TEXT),
    Leaf("eventInformation.ghTypes.ghType", "gh_type", TEXT),
    Leaf("eventInformation.ghTypes.ghSubType", "gh_sub_type", TEXT),
    Leaf(
        "eventInformation.timeInformation.screenTimeInformation.screenStartTime",
        "screen_start_time",
        INTEGER,
    ),
    Leaf(
        "eventInformation.timeInformation.screenTimeInformation.screenEndTime",
        "screen_end_time",
        INTEGER,
    ),
    Leaf(
        "eventInformation.timeInformation.sectionTimeInterval.startTime",
        "section_start",
        INTEGER,
    ),
    Leaf(
        "eventInformation.timeInformation.sectionTimeInterval.stopTime",
        "section_stop",
        INTEGER,
    ),
    Leaf("payload.type", "payload_type", TEXT),
    Leaf("payload.category", "category", TEXT),
    Leaf("payload.title", "title", TEXT),
    Leaf("payload.description", "description", TEXT),
    Leaf("payload.tags", "tags", TEXT_LIST),
    Leaf("payload.sectionTimeInterval.startTime", "payload_start", INTEGER),
    Leaf("payload.sectionTimeInterval.stopTime", "payload_stop", INTEGER),
    Leaf("payload.metadata.url", "url", TEXT),
    Leaf("payload.metadata.format", "media_format", TEXT),
    Leaf("payload.metadata.language", "media_language", TEXT),
    Leaf("payload.metadata.size", "media_size", INTEGER),
    Leaf("payload.metadata.rating", "rating", REAL),
    Leaf("payload.metadata.geo.latitude", "latitude", REAL),
    Leaf("payload.metadata.geo.longitude", "longitude", REAL),
    Leaf("user", "user_label", TEXT),
)

LEAF_PATHS = {leaf.name: leaf.path for leaf in LEAVES}

# Each event stores the same interval in three pairs of start and stop fields.
START_LEAVES = ("screen_start_time", "section_start", "payload_start")
STOP_LEAVES = ("screen_end_time", "section_stop", "payload_stop")
TIME_LEAVES = ("app_installed_time", "last_update_time", *START_LEAVES, *STOP_LEAVES)


def build_path_tree(values_by_path: Mapping[str, Any]) -> dict[str, Any]:
    """Convert ``{"a.b": x}`` to ``{"a": {"b": x}}``, preserving the order in which keys first appear."""
    conflicts = sorted(
        {parent for path in values_by_path for parent in get_parent_paths(path)}
        & values_by_path.keys()
    )
    if conflicts:
        raise ValueError(
            f"paths are used both for a value and for a struct: {conflicts}"
        )
    tree: dict[str, Any] = {}
    for path, value in values_by_path.items():
        *parents, key = path.split(".")
        node = tree
        for parent in parents:
            node = node.setdefault(parent, {})
        node[key] = value
    return tree


def get_parent_paths(path: str) -> list[str]:
    """Return the paths of the structs that enclose ``path``, outermost first."""
    keys = path.split(".")
    return [".".join(keys[:depth]) for depth in range(1, len(keys))]


def _build_struct_type(tree: Mapping[str, Any]) -> StructType:
    return StructType(
        [
            StructField(
                key, _build_struct_type(node) if isinstance(node, dict) else node
            )
            for key, node in tree.items()
        ]
    )


def event_type(leaf_names: Collection[str]) -> StructType:
    """Return the event schema pruned to the given leaf fields."""
    return _build_struct_type(
        build_path_tree(
            {leaf.path: leaf.data_type for leaf in LEAVES if leaf.name in leaf_names}
        )
    )


EVENT_TYPE = event_type(LEAF_PATHS)

STRUCT_PATHS = tuple(
    dict.fromkeys(parent for leaf in LEAVES for parent in get_parent_paths(leaf.path))
)
