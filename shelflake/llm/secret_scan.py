"""Detect leaked credentials by correlating their components, using only DataFrame functions.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are reported wherever they match. Weak patterns, such as a user name, an address or a random-looking
string, are common in harmless text, so they are reported only if an interval join finds a
complementary match nearby in the same scope (paragraph).
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelflake.llm.frames import pack_and_join, unpack_docs
from shelflake.sources.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum distance, in characters, between two components of the same credential.
MAX_MATCH_DISTANCE = 200


class SecretPattern(NamedTuple):
    """A Java regex for one kind of credential component, matched left to right without overlaps.

    ``group`` is the capture group that holds the value, and must be at the end of the match.
    Matches whose value is shorter than ``min_length`` characters are dropped.
    """

    kind: str
    role: str
    regex: str
    strong: bool = False
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

PATTERNS = (
    SecretPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        group=2,
        min_length=6,
    ),
    SecretPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    SecretPattern("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    SecretPattern(
        "login",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        group=1,
    ),
    SecretPattern(
        "phrase",
        SECRET,
        rf"""(?i)(?:pass|passphrase|pwd|pin|_key){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        group=1,
    ),
    SecretPattern(
        "random",
        SECRET,
        r"(?<![\w+/])(?=[\w+/]{30})(?=[\w+/]*[a-z])(?=[\w+/]*[A-Z])(?=[\w+/]*\d)[\w+/]+={0,2}",
    ),
    SecretPattern("userinfo", SECRET, r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
    SecretPattern("url", ENDPOINT, r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""),
    SecretPattern(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}([\w.-]++(?::\d+)?)(?!://)",
        group=1,
    ),
)

_SCOPE_END = SecretPattern("scope_end", "scope_end", r"\n[\x20\t\r]*\n")


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    max_distance: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Add a ``findings`` column of reported matches, sorted by start offset, then pattern order.

    Each finding has ``start``, ``end`` (exclusive) and ``value_start`` offsets in code points, plus
    its pattern's ``rank``, ``kind``, ``role`` and ``strong``. Texts are never truncated, and null
    or empty texts have no findings. Findings depend only on the text, so rows with a null or
    duplicate id are scanned too. Empty input returns no rows.
    """
    joined = _with_findings(docs, patterns, max_distance)
    return unpack_docs(joined, findings=coalesce("findings", array()))


def redact_secrets(
    docs: DataFrame,
    mask: str = "<redacted>",
    patterns: Sequence[SecretPattern] = PATTERNS,
    max_distance: int = MAX_MATCH_DISTANCE,
) -> DataFrame:
    """Replace the value of every finding with ``mask``. Texts without findings are unchanged."""
    findings = _filter_reportable_matches(_find_matches(docs, patterns), max_distance)
    offset_window = Window.partitionBy("key").orderBy("value_start", "end")
    prev_max_end = F.max("end").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = col("reached").isNull() | (col("value_start") > col("reached"))
    gap = struct(
        coalesce("reached", lit(0)).alias("from"), col("value_start").alias("to")
    )
    unmasked_spans = (
        findings.withColumn("reached", prev_max_end)
        .groupBy("key")
        .agg(
            sort_array(collect_list(when(starts_new_span, gap))).alias("gaps"),
            F.max("end").alias("tail"),
        )
    )

    def apply_mask(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        gaps = transform("gaps", lambda gap: slice_text(gap["from"], gap["to"]))
        return array_join(
            array_append(gaps, slice_text(col("tail"), size(characters))), mask
        )

    # Split into characters once and slice to stay linear; each substring call would rescan.
    text = col("doc.text")
    redacted = transform(array(split(text, "")), apply_mask)[0]
    joined = pack_and_join(docs, unmasked_spans.hint("rebalance"), key=_row_key())
    return unpack_docs(
        joined, text=when(col("gaps").isNull(), text).otherwise(redacted)
    )


def _row_key() -> Column:
    """Build a non-null join key. Including the id spreads identical texts across tasks."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _with_findings(
    docs: DataFrame, patterns: Sequence[SecretPattern], max_distance: int
) -> DataFrame:
    finding = struct("start", "rank", "end", "value_start", "kind", "role", "strong")
    findings = _filter_reportable_matches(
        _find_matches(docs, patterns), max_distance
    ).groupBy("key")
    findings = findings.agg(sort_array(collect_list(finding)).alias("findings"))
    return pack_and_join(docs, findings.hint("rebalance"), key=_row_key())


def _find_matches(docs: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Find all matches with their offsets and ``scope``. Only lengths are shuffled, never text."""
    # A finding requires a strong match or a secret, so this prefilter drops most texts.
    prefilters = [
        col("text").rlike(p.regex) for p in patterns if p.strong or p.role == SECRET
    ]
    candidates = docs.filter(reduce(or_, prefilters, lit(False)))
    match_lengths = concat(
        *(_steps(rank, p) for rank, p in enumerate([*patterns, _SCOPE_END]))
    )
    matches = candidates.select(_row_key().alias("key"), match_lengths.alias("steps"))
    matches = matches.select("key", inline_outer("steps")).repartition("key").distinct()

    pattern_window = Window.partitionBy("key", "rank").orderBy("number")
    doc_window = Window.partitionBy("key").orderBy("end")
    is_scope_end = col("role") == _SCOPE_END.role
    end = col("end")
    match_spans = (
        matches.withColumn(
            "end", F.sum(col("gap") + col("length")).over(pattern_window).cast("int")
        )
        .withColumn("scope", count_if(is_scope_end).over(doc_window))
        .filter(col("long_enough") & ~is_scope_end)
        .withColumns(
            {"start": end - col("length"), "value_start": end - col("value_length")}
        )
        .select(
            "key",
            "scope",
            "start",
            "end",
            "value_start",
            "rank",
            "kind",
            "role",
            "strong",
        )
    )
    return materialize(match_spans, "credential-parts")


def _steps(rank: int, pattern: SecretPattern) -> Column:
    """Return a pattern's matches in order, each with its length and the preceding gap's length."""
    regex = lit(pattern.regex)
    segments = arrays_zip(
        regexp_extract_all("text", regex, 0).alias("match"),
        regexp_extract_all("text", regex, pattern.group).alias("value"),
        split("text", pattern.regex).alias("gap"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            *(
                lit(getattr(pattern, name)).alias(name)
                for name in ("kind", "role", "strong")
            ),
            index.alias("number"),
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            length(segment["value"]).alias("value_length"),
            (length(segment["value"]) >= pattern.min_length).alias("long_enough"),
        )

    return transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        build_match_struct,
    )


def _filter_reportable_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Keep strong matches, and weak ones with a complement within ``max_distance`` in their scope.

    A secret complements an identifier or an endpoint, and vice versa. The interval join uses bins
    about ``max_distance`` wide, so each match is compared only with nearby matches.
    """

    def explode_bins(margin: int) -> Column:
        first = col("start") - margin
        last = col("end") + margin
        return explode(
            sequence(
                floor(first / (max_distance + 1)), floor(last / (max_distance + 1))
            )
        )

    weak = (
        matches.filter(~col("strong"))
        .withColumn("cell", explode_bins(max_distance))
        .alias("weak")
    )
    other = matches.withColumn("cell", explode_bins(0)).alias("other")
    join_conditions = [
        *(
            col(f"weak.{name}") == col(f"other.{name}")
            for name in ("key", "scope", "cell")
        ),
        (col("weak.role") == SECRET) != (col("other.role") == SECRET),
        col("other.start") <= col("weak.end") + max_distance,
        col("weak.start") <= col("other.end") + max_distance,
    ]
    confirmed_weak = (
        weak.join(other, join_conditions, "left_semi").drop("cell").distinct()
    )
    return matches.filter("strong").unionByName(confirmed_weak)
