"""The raw answers that loaders give to status requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, timestamp_seconds, when

from stowline.functions import json_values
from stowline.functions.json_values import get_integer_field, get_string_field
from stowline.functions.text import evaluate_once

POLL_ORDER = ("polled_at", "poll_id")

# Column names for the members of a loader's ``overallStatus`` object.
_TEXT_MEMBERS = {
    "status": "status",
    "full_uri": "fullUri",
    "error_details": "errorDetails",
}
_INTEGER_MEMBERS = {
    "total_records": "totalRecords",
    "loaded_records": "loadedRecords",
    "duplicates": "totalDuplicates",
    "parsing_errors": "parsingErrors",
    "insert_errors": "insertErrors",
    "time_spent": "totalTimeSpent",
}
_ERROR_MEMBERS = ("code", "message")
_SCALARS = dict.fromkeys(
    (*_TEXT_MEMBERS.values(), *_INTEGER_MEMBERS.values(), "startTime"), {}
)
_RESPONSE_FIELDS = {
    "payload": {
        "overallStatus": {**_SCALARS, "errors": dict.fromkeys(_ERROR_MEMBERS, {})}
    }
}
_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"
# A timestamp is a signed 64-bit count of microseconds.
_LAST_EPOCH_SECOND = (2**63 - 1) // 1_000_000


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add ``is_report`` and the typed fields of ``payload.overallStatus``.

    An answer is a report if it is JSON with such an object. Fields that are absent or of another
    type are null. ``response_json`` is kept only for other answers, for quarantine.
    """
    overall = col("overall")
    errors = json_values.get_field(overall, "errors")
    error_fields = struct(
        *(get_string_field(errors, name).alias(name) for name in _ERROR_MEMBERS)
    )
    found = json_values.document_value(col("document"), ".payload.overallStatus")
    fields = {
        "is_report": json_values.is_object(overall),
        "response_json": when(~json_values.is_object(overall), col("response_json")),
        **{
            column: get_string_field(overall, name)
            for column, name in _TEXT_MEMBERS.items()
        },
        **{
            column: get_integer_field(overall, name)
            for column, name in _INTEGER_MEMBERS.items()
        },
        "start_time": _parse_start_time(overall),
        "errors": when(json_values.is_object(errors), error_fields),
    }
    return (
        json_values.with_parsed_document(polls, "response_json", _RESPONSE_FIELDS)
        .withColumn("overall", evaluate_once(found))
        .withColumns(fields)
        .drop("document", "overall")
    )


def filter_reports(parsed: DataFrame) -> DataFrame:
    """The reports among the rows of :func:`parse_polls`."""
    return parsed.filter("is_report").drop("is_report", "response_json")


def other_answers(parsed: DataFrame) -> DataFrame:
    """The answers that are no reports, with their text."""
    return parsed.filter(~col("is_report")).select(
        "poll_id", "load_id", "response_json"
    )


def _parse_start_time(overall: Column) -> Column:
    """Loaders give epoch seconds or ISO text, and 0 for a load that hasn't started."""
    seconds = get_integer_field(overall, "startTime")
    text = get_string_field(overall, "startTime")
    return when(
        seconds.between(1, _LAST_EPOCH_SECOND), timestamp_seconds(seconds)
    ).when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ltz"))
