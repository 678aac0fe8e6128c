"""Detection and redaction of multi-part credentials using only built-in Spark functions.

A username, host or random-looking string is harmless on its own. These weak matches are reported
only when a complementary match is nearby in the same scope: an identifier or endpoint requires a
secret, and a secret requires an identifier or endpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.operators.joins import join_summary
from hourmart.storage.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BOUNDARY = "boundary"


@dataclass(frozen=True)
class DetectionRule:
    """A rule that detects one kind of credential part with the Java regex `pattern`.

    Matches are leftmost and non-overlapping, and must not be empty. A match is kept only if it also
    matches `confirm`. A prefilter skips texts that contain none of the `hints` or, if `is_long` is
    set, that don't match `LONG_WORD_PATTERN`.
    """

    kind: str
    role: str
    pattern: str
    is_weak: bool = False
    confirm: str = ""
    hints: Sequence[str] = ("",)
    is_long: bool = False


# Matches 24 consecutive non-space characters. The scan skips between spaces and never restarts.
LONG_WORD_PATTERN = r"(?s)\A(?:.{0,23}\x20)*+.{24}"

_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

RULES = (
    DetectionRule(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        confirm=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
        hints=(":", "="),
    ),
    DetectionRule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    DetectionRule("hex", SECRET, r"[0-9a-f]{24,}", is_long=True),
    DetectionRule(
        "linked_account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key|app)_?s?id){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        is_weak=True,
        hints=(":", "="),
    ),
    DetectionRule(
        "linked_password",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass(?:wd|word|phrase)?|pwd|pin|secret|key){_ASSIGNMENT_PATTERN}[^\s\"',;]{{3,}}",
        is_weak=True,
        hints=(":", "="),
    ),
    DetectionRule(
        "linked_userinfo",
        SECRET,
        r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)",
        is_weak=True,
        hints=("://",),
    ),
    DetectionRule(
        "linked_key",
        SECRET,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        is_weak=True,
        confirm=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*\d)",
        is_long=True,
    ),
    DetectionRule(
        "linked_endpoint",
        ENDPOINT,
        r"(?:\b[a-z][a-z0-9]{1,15}://(?![^\s/]*@)|(?<=@))[\w-]++\.[\w.-]*\w(?::\d+)?(?:/[\w./-]*)?",
        is_weak=True,
        hints=("://",),
    ),
    DetectionRule(
        "linked_host",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w-]++\.[\w.-]*\w(?::\d+)?",
        is_weak=True,
        hints=(":", "="),
    ),
)

# A blank line or a [section] heading starts a new scope.
SCOPE_BOUNDARY = DetectionRule(
    "scope", BOUNDARY, r"\n[ \t\r]*+(?:\n|\[[^\]\n]{1,80}\])"
)

MAX_LINK_DISTANCE = 256


def find_secrets(
    documents: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id` and the credential `spans` detected in its full `text`.

    A span has a `kind`, `start` and exclusive `end` offsets in code points, and `is_linked`, which
    is true if a non-overlapping complementary match is within `max_distance` characters in the
    same scope. Spans are sorted by start offset, then by the order of `rules`.

    Null and empty texts have no spans. Duplicate rows are preserved, ids may be null or
    non-unique, and other columns are ignored. The text column is never shuffled.
    """
    texts = documents.select("doc_id", "text")
    spans = _find_spans_by_text(
        texts.filter(_may_contain_secret(rules)), rules, max_distance
    )
    joined = join_summary(
        texts.select("doc_id", _text_key()), spans, ["text_key"], "left"
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    max_distance: int = MAX_LINK_DISTANCE,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that `find_secrets` detects in `text` with `mask`.

    All rows and columns are preserved. Overlapping spans share one mask. Texts without spans,
    including nulls, are unchanged, and only rows that may contain a secret are shuffled.
    """
    candidates = materialize(documents.filter(_may_contain_secret(rules)))
    rows = candidates.select(F.struct("*").alias("row"), _text_key())
    joined = join_summary(
        rows, _find_spans_by_text(candidates, rules, max_distance), ["text_key"], "left"
    )
    text = F.coalesce(
        _mask_spans(F.col("row.text"), F.col("covered"), mask), "row.text"
    )
    redacted = joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return documents.filter(~_may_contain_secret(rules)).union(redacted)


def _text_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("text_key")


def _contains_hint(rule: DetectionRule) -> Column:
    return reduce(or_, [F.col("text").contains(hint) for hint in rule.hints])


def _may_contain_secret(rules: Sequence[DetectionRule]) -> Column:
    """Check whether the text could have a span. Weak identifiers and endpoints alone never do."""
    anchor_rules = [rule for rule in rules if rule.role == SECRET or not rule.is_weak]
    has_short_match = _matches_any([rule for rule in anchor_rules if not rule.is_long])
    has_long_match = _matches_any([rule for rule in anchor_rules if rule.is_long])
    return F.coalesce(
        has_short_match | (F.col("text").rlike(LONG_WORD_PATTERN) & has_long_match),
        F.lit(False),
    )


def _matches_any(rules: Sequence[DetectionRule]) -> Column:
    conditions = [
        _contains_hint(rule) & F.col("text").rlike(rule.pattern) for rule in rules
    ]
    return reduce(or_, conditions, F.lit(False))


def _find_spans_by_text(
    texts: DataFrame, rules: Sequence[DetectionRule], max_distance: int
) -> DataFrame:
    """Return `spans` per `text_key`, with each span's start and running max end in `covered`."""
    matches = materialize(_locate_matches(texts, rules))
    reported = _link_nearby_matches(matches, max_distance).filter(
        "is_linked OR NOT is_weak"
    )
    text_window = Window.partitionBy("text_key").orderBy("start", "rule")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct("start", "rule", "kind", "end", "is_linked", "masked_to")
        )
    )
    return (
        reported.withColumn("masked_to", F.max("end").over(text_window))
        .groupBy("text_key")
        .agg(sorted_spans.alias("ordered"))
        .selectExpr(
            "text_key",
            "transform(ordered, s -> struct(s.kind, s.start, s.end, s.is_linked)) AS spans",
            "transform(ordered, s -> struct(s.start, s.masked_to)) AS covered",
        )
    )


def _locate_matches(texts: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return every confirmed match with its offsets and scope.

    Spark's regex extraction returns no offsets, so they are computed as a running sum of match and
    gap lengths. Rows are deduplicated first so that each window partition covers a single text.
    """
    matches = [
        _extract_matches(rule, index)
        for index, rule in enumerate([*rules, SCOPE_BOUNDARY])
    ]
    rule_window = Window.partitionBy("text_key", "rule").orderBy("nth")
    text_window = Window.partitionBy("text_key").orderBy("start")
    return (
        texts.select(_text_key(), F.inline(F.concat(*matches)))
        .distinct()
        .repartition("text_key")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(rule_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role") == BOUNDARY).over(text_window))
        .filter(F.col("is_confirmed") & (F.col("role") != BOUNDARY))
        .select("text_key", "scope", "rule", "kind", "role", "is_weak", "start", "end")
    )


def _extract_matches(rule: DetectionRule, rule_index: int) -> Column:
    def build_match(pair: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.is_weak).alias("is_weak"),
            match_index.alias("nth"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["match"]).alias("length"),
            pair["match"].rlike(rule.confirm).alias("is_confirmed"),
        )

    pairs = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match"),
    )
    matches = F.transform(
        F.filter(pairs, lambda pair: pair["match"].isNotNull()), build_match
    )
    return F.when(_contains_hint(rule), matches).otherwise(F.array())


def _link_nearby_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Add `is_linked` using a binned range join, so only nearby matches are compared."""
    bin_size = max(max_distance, 1)
    binned = matches.selectExpr(
        "*", f"explode(sequence(start DIV {bin_size}, end DIV {bin_size})) AS bin"
    )
    neighbours = matches.selectExpr(
        "text_key",
        "scope",
        f"explode(sequence((start - {max_distance}) DIV {bin_size}, (end + {max_distance}) DIV {bin_size})) AS bin",
        "struct(role, start, end) AS other",
    )
    join_condition = (
        f"(role = '{SECRET}') != (other.role = '{SECRET}')"
        f" AND greatest(other.start - end, start - other.end) BETWEEN 0 AND {max_distance}"
    )
    joined = join_summary(
        binned, neighbours, ["text_key", "scope", "bin"], "left", where=join_condition
    )
    return joined.groupBy(*matches.columns).agg(
        (F.count("other") > 0).alias("is_linked")
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Concatenate the segments of `text` outside `spans`, separated by `mask`.

    Slices a fixed-width encoding (UTF-32), because each string slice would scan from the start.
    """

    def join_segments(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_byte = (4 * start + 1).cast("int")
            size = (4 * (end - start)).cast("int")
            content = F.substring(encoded, first_byte, size)
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), content), "UTF-32"
            )

        def slice_before_span(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(spans, index - 1)["masked_to"], F.lit(0))
            return F.when(
                span["start"] >= previous_end, slice_text(previous_end, span["start"])
            )

        suffix = slice_text(F.element_at(spans, -1)["masked_to"], F.length(text))
        return F.array_join(
            F.array_append(F.transform(spans, slice_before_span), suffix), mask
        )

    return F.transform(F.array(F.encode(text, "UTF-32")), join_segments)[0]
