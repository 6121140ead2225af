"""JSON Lines exports of events: one body per line, exactly as it would be sent.

Exports are consumed by other tools, so reading an export directory directly returns each event once. Replaced
data is archived under ``_replaced`` rather than deleted; Spark, Hadoop and Arrow all ignore that directory. Only
subdirectories written by an export are ever archived.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickloom.functions.nesting import to_wire_json
from clickloom.functions.times import utc_date
from clickloom.operators.skew import find_skewed_keys
from clickloom.schema import EVENT_TYPE, LEAF_PATHS, event_type
from clickloom.sources.files import escape_glob, list_paths, move
from clickloom.sources.stored import StoredTable

# Every line repeats the same keys, so the files compress well. Most JSON Lines readers decompress gzip automatically.
LINES_COMPRESSION = "gzip"

_DAY = "queued_day"
_EVENTS_PER_BLOCK_BITS = 17


def write_lines(
    events: DataFrame, folder: str, compression: str = LINES_COMPRESSION
) -> None:
    """Overwrite the export in ``folder`` with the event bodies. Use compression ``"none"`` for plain text."""
    table = StoredTable(
        events.sparkSession, folder, file_format="text", compression=compression
    )
    table.replace(events.select(to_wire_json("body")))
    _archive_replaced(
        events.sparkSession, folder, [commit.path for commit in table.commits()[:-1]]
    )


def read_lines(
    spark: SparkSession, folder: str, leaf_names: Collection[str] = LEAF_PATHS
) -> DataFrame:
    """Read an export as ``json_line`` and parsed ``body`` columns. Pass fewer ``leaf_names`` to reduce parsing cost."""
    lines = StoredTable(spark, folder, "json_line string", "text").read()
    return lines.withColumn("body", F.from_json("json_line", event_type(leaf_names)))


def write_daily(events: DataFrame, folder: str) -> None:
    """Deduplicate events and export them partitioned by the UTC day they were queued.

    Partitions for the days present in ``events`` are overwritten in a single commit. Other partitions are untouched.
    """
    day = utc_date(F.unix_seconds("queued_at"))
    block = F.shiftright("event_no", _EVENTS_PER_BLOCK_BITS)
    lines = events.select(
        day.alias(_DAY),
        block.alias("block"),
        "event_no",
        to_wire_json("body").alias("json_line"),
    )
    skewed_keys = find_skewed_keys(events, ["event_no"], count_first=False)
    if skewed_keys:
        lines = lines.filter(~skewed_keys.holds_row).unionByName(
            lines.filter(skewed_keys.holds_row).distinct()
        )
    # A single shuffle co-locates duplicates, limits the file count per day, and still splits large days into blocks.
    deduplicated = lines.repartition(_DAY, "block").dropDuplicates(
        [_DAY, "block", "event_no"]
    )
    table = StoredTable(events.sparkSession, folder, file_format="text")
    table.append(deduplicated.select(_DAY, "json_line"), partition_by=[_DAY])
    partitions = _list_exported_days(events.sparkSession, folder)
    latest_paths = dict(partitions)
    _archive_replaced(
        events.sparkSession,
        folder,
        [path for day, path in partitions if path != latest_paths[day]],
    )


def list_day_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the current partition directory for each exported day, keyed by ISO date."""
    return dict(_list_exported_days(spark, folder))


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Read a daily export with the declared event schema, returning ``queued_day`` and ``body``."""
    table = StoredTable(
        spark,
        folder,
        StructType([*EVENT_TYPE.fields, StructField(_DAY, DateType())]),
        "json",
    )
    rows = table.read_paths(list(list_day_folders(spark, folder).values()))
    return rows.select(_DAY, F.struct(*EVENT_TYPE.names).alias("body"))


def _list_exported_days(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return ``(day, path)`` for each partition directory that has not been archived, oldest commit first."""
    return [
        (path.rpartition("=")[2], path)
        for commit in StoredTable(spark, folder).commits()
        for path in list_paths(spark, f"{escape_glob(commit.path)}/{_DAY}=*")
    ]


def _archive_replaced(
    spark: SparkSession, folder: str, replaced_paths: list[str]
) -> None:
    for path in replaced_paths:
        move(spark, path, f"{folder}/_replaced/{path.rpartition('commit=')[2]}")
