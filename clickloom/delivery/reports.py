"""Format receipts as log lines or JSON reports, and parse log lines back into receipts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.delivery.sender import NO_REPLY_STATUS
from clickloom.functions.nesting import to_wire_json
from clickloom.operators.ordered import with_row_index

# The two log line formats, which log tools match verbatim, and the placeholder for null values.
SENT_LOG_FORMAT = "✅ Événement %s envoyé - Statut: %s"
ERROR_LOG_FORMAT = "❌ Erreur lors de l'envoi de l'événement %s: %s"
NULL_TEXT = "None"

_ID_PATTERN = "([^ :]+)"
_SENT_PATTERN = r"(?s)\A" + SENT_LOG_FORMAT % (_ID_PATTERN, "([0-9]{3})") + r"\z"
_ERROR_PATTERN = r"(?s)\A" + ERROR_LOG_FORMAT % (_ID_PATTERN, "(.*)") + r"\z"


def format_log_lines(receipts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, ``kind`` and ``log_line`` of each receipt. HTTP error responses count as sent."""

    def format_line(template: str, *columns: str) -> Column:
        return F.format_string(
            template,
            *(
                F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT))
                for name in columns
            ),
        )

    is_transport_error = F.col("transport_error")
    text = F.when(
        is_transport_error, format_line(ERROR_LOG_FORMAT, "event_id", "message")
    ).otherwise(format_line(SENT_LOG_FORMAT, "event_id", "status"))
    return receipts.select(
        *keep,
        F.when(is_transport_error, "error").otherwise("sent").alias("kind"),
        text.alias("log_line"),
    )


def parse_log_receipts(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse a receipt from each ``raw_text`` that fully matches a log format. Other lines are dropped."""
    text = F.col("raw_text")
    is_transport_error = text.startswith(ERROR_LOG_FORMAT[0])

    def extract_group(index: int) -> tuple[Column, Column]:
        return F.regexp_extract(text, _ERROR_PATTERN, index), F.regexp_extract(
            text, _SENT_PATTERN, index
        )

    (failed_id, sent_id), (cause, status) = extract_group(1), extract_group(2)
    return lines.filter(text.rlike(_SENT_PATTERN) | text.rlike(_ERROR_PATTERN)).select(
        *keep,
        F.nullif(
            F.when(is_transport_error, failed_id).otherwise(sent_id), F.lit(NULL_TEXT)
        ).alias("event_id"),
        F.when(is_transport_error, NO_REPLY_STATUS)
        .otherwise(status.try_cast("int"))
        .alias("status"),
        is_transport_error.alias("transport_error"),
        F.when(is_transport_error, cause).alias("cause"),
    )


def _concat_ordered(order_by: Sequence[str], text: Column) -> Column:
    """Aggregate a group's ``text`` values into a comma-separated string, sorted by ``order_by``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("_text"))))["_text"],
        ",",
    )


def _aggregate_report_entries(order_by: Sequence[str]) -> Column:
    return _concat_ordered(
        order_by,
        to_wire_json(F.struct(F.col("event_id").alias("eventId"), "status", "message")),
    )


def _wrap_report_json(entries: Column) -> Column:
    return F.concat(F.lit('{"results":['), entries, F.lit("]}"))


def aggregate_small_report(order_by: Sequence[str]) -> Column:
    """Aggregate a group of receipts into a JSON report. Use only for groups with a known, small maximum size."""
    return _wrap_report_json(_aggregate_report_entries(order_by))


def _paginate_receipts(receipts: DataFrame, page_size: int) -> DataFrame:
    projected = receipts.select("run_id", "attempt_no", "event_id", "status", "message")
    indexed = with_row_index(projected, ["run_id"], ["attempt_no"], "position")
    return indexed.groupBy(
        "run_id", F.expr(f"position div {page_size:d}").alias("page_no")
    ).agg(
        F.count("*").alias("receipts"),
        F.min_by("event_id", "position").alias("first_event_id"),
        F.max_by("event_id", "position").alias("last_event_id"),
        _aggregate_report_entries(["position"]).alias("entries"),
    )


def report_pages(receipts: DataFrame, page_size: int = 10_000) -> DataFrame:
    """Paginate each run's receipts, in send order, into JSON reports of ``page_size`` entries. Scales to any run."""
    return (
        _paginate_receipts(receipts, page_size)
        .withColumn("report", _wrap_report_json(F.col("entries")))
        .drop("entries")
    )


def build_run_reports(
    receipts: DataFrame, page_size: int = 10_000, max_bytes: int = 2**31 - 2**20
) -> DataFrame:
    """Build a single JSON report per run, with its receipts in send order.

    Pages are sorted and serialized in parallel and only concatenated at the end. A report is still a single value,
    which Spark limits to 2 GB. A run larger than ``max_bytes`` fails the job before its pages are concatenated: use
    :func:`report_pages` for such runs.
    """
    run_bytes = F.sum(F.octet_length("entries") + 1).over(Window.partitionBy("run_id"))
    error_message = F.format_string(
        "the report of run %s is too large for one value; use report_pages", "run_id"
    )
    checked_entries = F.when(
        run_bytes > max_bytes, F.raise_error(error_message)
    ).otherwise(F.col("entries"))
    return (
        _paginate_receipts(receipts, page_size)
        .withColumn("entries", checked_entries)
        .groupBy("run_id")
        .agg(
            F.sum("receipts").alias("receipts"),
            F.min_by("first_event_id", "page_no").alias("first_event_id"),
            F.max_by("last_event_id", "page_no").alias("last_event_id"),
            _wrap_report_json(_concat_ordered(["page_no"], F.col("entries"))).alias(
                "report"
            ),
        )
    )
