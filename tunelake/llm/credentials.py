"""Scan for secrets and link the parts of each credential, using only Spark SQL.

Some secrets are identifiable by their format. Other strings, such as forty random characters, a
username or a host, are sensitive only in combination. Such a weak candidate is reported when its
scope contains a complementary part: a secret for an identifier or endpoint, and vice versa. An
interval join links nearby or overlapping parts, and window functions over the scope link the rest.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.patterns import find_matches, let, redact
from tunelake.llm.rows import row_key, text_or_empty, join_annotations
from tunelake.workspace import materialize, scratch

# A scope ends at a blank line, at a `---` line and before a `[section]` header.
SCOPE_DELIMITER_PATTERN = (
    r"\n(?:[ \t\r]*+\n|---++[ \t\r]*+\n|(?=\[[\w .-]{1,80}\][ \t\r]*+\n))"
)


@dataclass(frozen=True)
class CredentialPart:
    """Detection rule for a credential part. A `weak` part requires a complement in its scope."""

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    weak: bool = False
    valid: Callable[[Column], Column] | None = None


def _assigns_long_value(match: Column) -> Column:
    return match.rlike(r"""^[^:=]*+[:=] *+["']?+.{8}""")


def _has_mixed_case_and_digit(match: Column) -> Column:
    return match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")


# Default detection rules: standalone parts first, then weak ones.
CREDENTIAL_PARTS = (
    CredentialPart(
        "assign",
        "secret",
        r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)"""
        r"""["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        valid=_assigns_long_value,
    ),
    CredentialPart("access", "identifier", r"AKIA[A-Z0-9]{12,}+"),
    CredentialPart("hex", "secret", r"[0-9a-f]{32,}+"),
    CredentialPart(
        "account",
        "identifier",
        r"""(?i)(?=[ulca])(?<![a-z])(?:user(?:_?name)?|login|(?:client|account|app)_?id)"""
        r"""["']? *+[:=] *+["']?[\w.@-]{3,}+""",
        weak=True,
    ),
    CredentialPart(
        "opaque",
        "secret",
        r"[\w+/-](?<![\w+/.:-].)[\w+/-]{23,}+={0,2}",
        True,
        _has_mixed_case_and_digit,
    ),
    CredentialPart(
        "url_password", "secret", r":(?<=\w:)(?!//)[^\s:/@]{4,}+@(?=\w)", weak=True
    ),
    CredentialPart(
        "endpoint",
        "endpoint",
        r"""(?=[hfspmrae])(?<!\w)"""
        r"""(?:(?:https?|s?ftp|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://(?:[^\s/@]++@)?"""
        r"""|(?:host|server|endpoint)["']? *+[:=] *+["']?(?!\w++://))[\w.-]++(?::[0-9]++)?""",
        weak=True,
    ),
)


def find_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPart] = CREDENTIAL_PARTS,
    reach: int = 300,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add credential `spans` and the `redacted` text to every row.

    Each span has `start`, `end`, `kind`, `role` and `linked_to`. `linked_to` is the start of the
    nearest complementary part in the same scope at any distance (the earlier one on a tie), or null
    if there is none. `reach` is the maximum distance of the interval join; it affects performance
    only. Spans are sorted by start, then in the order of `parts`, and different kinds may overlap.
    Parts never link across rows, even with the same id. A null or empty text has no spans.
    """
    text = text_or_empty(text_column)
    key = row_key(id_column, text_column)
    with scratch(docs.sparkSession) as workspace:
        candidates = workspace.keep(
            _find_scoped_parts(docs.select(key.alias("key"), text.alias("text")), parts)
        )
        joined = candidates.join(
            _find_nearest_complements(candidates, reach),
            ["key", "start", "order"],
            "left",
        )
        linked = joined.withColumn(
            "linked_to", F.coalesce("linked_to", _nearest_complement_in_scope())
        )
        reported = linked.filter(~F.col("weak") | F.col("linked_to").isNotNull())
        span = F.struct("start", "order", "end", "kind", "role", "linked_to")
        spans = F.transform(
            F.sort_array(F.collect_list(span)), lambda s: s.dropFields("order")
        )
        annotations = materialize(reported.groupBy("key").agg(spans.alias("spans")))
    annotated = join_annotations(docs, key, annotations, spans=F.array())
    return annotated.withColumn("redacted", redact(text, F.col("spans")))


def _find_scoped_parts(texts: DataFrame, parts: Sequence[CredentialPart]) -> DataFrame:
    """Return one row per candidate, with the index of its `scope` within the document."""

    def find_spans(
        order: int, pattern: str, validator: Callable | None = None
    ) -> Column:
        def to_span(match: Column) -> Column:
            return match.dropFields("value", "around").withField("order", F.lit(order))

        return F.transform(find_matches(F.col("text"), pattern, validator), to_span)

    def append_delimiters(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, F.concat(spans, find_spans(-1, SCOPE_DELIMITER_PATTERN))
        )

    candidates = F.concat(
        *(find_spans(i, part.pattern, part.valid) for i, part in enumerate(parts))
    )
    is_delimiter = F.col("order") < 0
    scope = F.count_if(is_delimiter).over(Window.partitionBy("key").orderBy("start"))
    part_columns = {
        name: F.lit([getattr(part, name) for part in parts])[F.col("order")]
        for name in ("kind", "role", "weak")
    }
    matches = texts.select(
        "key", F.inline(let(candidates, append_delimiters))
    ).distinct()
    return (
        matches.withColumn("scope", scope)
        .filter(~is_delimiter)
        .withColumns(part_columns)
    )


def _find_nearest_complements(candidates: DataFrame, reach: int) -> DataFrame:
    """Find each part's nearest complement within `reach` characters using an interval join.

    Parts are joined on bins of `reach` characters, each of which holds only a few parts.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        width = max(reach, 1)
        return F.explode(
            F.sequence(F.floor(start / width), F.floor(end / width))
        ).alias("cell")

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == "secret"
    probes = candidates.select(
        "*", (~is_secret).alias("secret"), explode_bins(start - reach, end + reach)
    )
    complements = candidates.select(
        "key",
        "scope",
        is_secret.alias("secret"),
        start.alias("other_start"),
        end.alias("other_end"),
        explode_bins(start, end),
    )
    gap = F.greatest(F.col("other_start") - end, start - F.col("other_end"), F.lit(0))
    nearest = F.min_by("other_start", F.struct(gap, "other_start")).alias("linked_to")
    nearby_pairs = probes.join(complements, ["key", "scope", "cell", "secret"]).filter(
        gap <= reach
    )
    return nearby_pairs.groupBy("key", "start", "order").agg(nearest)


def _nearest_complement_in_scope() -> Column:
    """Return the start of the nearest complement in the scope, assuming none overlaps the part."""
    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == "secret"
    running_window = Window.partitionBy("key", "scope").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def find_nearest(order: Column, edge: Column) -> Column:
        # Sort once per direction, since an unbounded following frame takes quadratic time.
        candidate = F.struct(edge.alias("edge"), start)
        window = running_window.orderBy(order)
        secret, other = (
            F.min(F.when(has_role, candidate)).over(window)
            for has_role in (is_secret, ~is_secret)
        )
        return F.when(is_secret, other).otherwise(secret)

    # Parts can nest, so the nearest preceding one is the last to end, not the last to start.
    before = find_nearest(start.asc(), -end)
    after = find_nearest(start.desc(), start)
    after_is_nearer = before.isNull() | (after["edge"] - end < start + before["edge"])
    return F.when(after_is_nearer, after["start"]).otherwise(before["start"])
