"""Header columns of the WARC source, and evaluation of pushed-down filters on record headers."""

import operator

from pyspark.sql import datasource as pushed

from hourmart.llm.warc.records import Headers

# Maps each header column to its field name in the WARC standard.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

_COMPARISONS = {
    pushed.EqualTo: operator.eq,
    pushed.GreaterThan: operator.gt,
    pushed.GreaterThanOrEqual: operator.ge,
    pushed.LessThan: operator.lt,
    pushed.LessThanOrEqual: operator.le,
    pushed.StringStartsWith: str.startswith,
    pushed.StringEndsWith: str.endswith,
    pushed.StringContains: operator.contains,
}
_NULL_AWARE_FILTERS = pushed.IsNull, pushed.IsNotNull, pushed.EqualNullSafe, pushed.In


def get_header_value(headers: Headers, column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


def is_header_filter(condition: pushed.Filter) -> bool:
    if isinstance(condition, pushed.Not):
        return is_header_filter(condition.child)
    is_supported = isinstance(condition, (*_COMPARISONS, *_NULL_AWARE_FILTERS))
    return is_supported and condition.attribute[0] in HEADER_COLUMNS


def evaluate_filter(condition: pushed.Filter, headers: Headers) -> bool | None:
    """Evaluate a header filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, pushed.Not):
        child_result = evaluate_filter(condition.child, headers)
        return None if child_result is None else not child_result
    value = get_header_value(headers, condition.attribute[0])
    if isinstance(condition, pushed.IsNull | pushed.IsNotNull):
        return (value is None) == isinstance(condition, pushed.IsNull)
    if isinstance(condition, pushed.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, pushed.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
