"""PII detection and redaction using bootstrapped contextual extraction.

Strict detectors supply seed entities. The words around each identifier-like mention form lexical patterns, and
patterns and instances are scored iteratively over their bipartite graph: a pattern is reliable if most of its
distinct instances are of one kind, which is then propagated to its other instances. This finds identifiers that no
detector covers, such as a local phone number after "call me at". Only built-in functions are used, and the graph
holds only the mentions, never the document texts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from campuslake.functions.quoting import literal
from campuslake.llm.execution import staged
from campuslake.llm.expressions import (
    with_columns_evaluated_once,
    skew_join_findings,
    select_keyed_texts,
    let,
    regex_matches,
    pack_documents,
    struct,
)
from campuslake.operators.frames import derive, project, summarise, union_all
from campuslake.operators.joins import lookup


@dataclass(frozen=True)
class Detector:
    """A regex detector that keeps the leftmost non-overlapping matches of ``pattern`` whose ``value`` passes ``check``.

    ``hint`` is a cheap prefilter: texts that fail it cannot contain a match and are skipped.
    """

    kind: str
    pattern: str
    check: str = "true"
    hint: str = "true"


_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM = "if(i % 2 = 0, int(digit), int(digit) * 2 - if(int(digit) > 4, 9, 0))"
_LUHN_SUM = f"aggregate(transform(split(reverse({_DIGITS_EXPR}), ''), (digit, i) -> {_LUHN_TERM}), 0, (a, b) -> a + b)"

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic backtracking and
# stack overflows on long character runs.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
        hint="has_digit",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        check=f"if(length({_DIGITS_EXPR}) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)",
        hint="has_digit",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=f"length({_DIGITS_EXPR}) BETWEEN 9 AND 15",
        hint="has_digit",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Credentials assigned to a name such as "token" or "password" seed an additional kind.
_SECRET_DETECTOR = Detector(
    "secret",
    r"""(?<=["'])(?<=(?i:token|secret|password|api_?key)["']? ?[=:] ?["'])[A-Za-z0-9_+/=-]{16,}+""",
    hint="contains(text, '=') OR contains(text, ':')",
)

# Matches any potential identifier: groups of digits, or a token containing a digit or an @.
_CANDIDATE_DETECTOR = Detector(
    "candidate",
    r"(?<![\w.%+@-])(?:[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){1,40}+(?![\w@]|[.-]\w)"
    r"|(?=[A-Za-z_.%+-]*+[0-9@])[\w@][\w.%+@-]*\w)",
    check="length(value) >= 6",
    hint="has_digit OR contains(text, '@')",
)
_DETECTORS = (*BASE_DETECTORS, _SECRET_DETECTOR, _CANDIDATE_DETECTOR)

CONTEXT_CHARS = 48

# Pseudocount of unlabelled instances added to each pattern, so a few chance matches cannot give high confidence.
CONFIDENCE_SMOOTHING = 2

_SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string, base: boolean, confidence: double>>"
_PRECEDING_SPANS_WINDOW = "PARTITION BY key ORDER BY start, end DESC, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FOLLOWING_SPANS_WINDOW = "PARTITION BY key ORDER BY start DESC, end, kind DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating seed labels. ``known`` adds seed entities as rows of ``kind`` and ``value``."""

    iterations: int = 3
    min_confidence: float = 0.6
    known: DataFrame | None = None


def find_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in the full ``text`` of each input row.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``base`` (found by a base detector)
    and ``confidence``, and spans are sorted by those fields. Detected spans of different kinds may overlap; a
    learned span never overlaps another. A null or empty text has no spans. Duplicate rows each get their spans but
    count only once in scoring. Null ids are preserved. Empty input returns an empty result.
    """
    span_expr = "struct(start, end, kind, base, confidence)"
    spans_df = summarise(
        _detect_spans(docs, config),
        "key",
        spans=f"sort_array(collect_list({span_expr}))",
    )
    joined_df = skew_join_findings(select_keyed_texts(docs).select("key"), spans_df)
    return project(
        joined_df,
        doc_id="key.id",
        spans=f"coalesce(spans, cast(array() AS {_SPANS_TYPE}))",
    )


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace the spans from ``find_spans`` with tags such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one tag, named after the span that starts first (the longest on a tie). Texts
    without spans, including nulls, are unchanged.
    """
    spans_df = derive(
        _detect_spans(docs, config),
        covered=f"coalesce(max(end) OVER ({_PRECEDING_SPANS_WINDOW}), 0)",
    )
    redaction_expr = struct(
        since="int(covered)", until="int(start)", tag="'<' || upper(kind) || '>'"
    )
    redactions_df = summarise(
        spans_df,
        "key",
        cuts=f"sort_array(collect_list(if(start >= covered, {redaction_expr}, NULL)))",
        rest="max(end)",
    )
    # Slice a character array because, unlike a string, it can seek to an offset in constant time.
    fragments_expr = "transform(cuts, cut -> concat_ws('', slice(chars, cut.since + 1, cut.until - cut.since), cut.tag))"
    redacted_expr = let(
        "chars",
        "split(document.text, '')",
        f"concat_ws('', {fragments_expr}, slice(chars, rest + 1, size(chars)))",
    )
    joined_df = skew_join_findings(pack_documents(docs), staged(redactions_df))
    document_col = col("document").withField("text", col("redacted")).alias("document")
    return (
        with_columns_evaluated_once(
            joined_df, redacted=f"if(cuts IS NULL, document.text, {redacted_expr})"
        )
        .select(document_col)
        .select("document.*")
    )


def _detect_spans(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    mentions_df = staged(_extract_mentions(docs))
    detected_df = mentions_df.filter("kind != 'candidate'")
    candidates_df = mentions_df.filter("kind = 'candidate'").drop("kind")
    learned_df = lookup(
        candidates_df, _score_instances(mentions_df, config), "instance", "inner"
    )
    is_base_expr = f"kind IN ({', '.join(map(literal, BASE_KINDS))})"
    spans_df = union_all(
        [
            derive(detected_df, base=is_base_expr, confidence="1D"),
            derive(learned_df, base="false"),
        ]
    )
    return spans_df.select("key", "start", "end", "kind", "base", "confidence")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return detected spans and the candidates that do not overlap them, with ``instance`` and lexical ``patterns``."""
    # Matches from duplicate rows are deduplicated map-side, before the windows group them by document.
    matches_df = _run_detectors(docs).distinct()
    with_offsets_df = derive(
        matches_df, end="sum(gap + chars) OVER (PARTITION BY key, kind ORDER BY place)"
    )
    valid_df = derive(with_offsets_df, start="end - chars").filter("is_valid")
    end_expr, start_expr = (
        f"if(kind = 'candidate', NULL, {col_name})" for col_name in ("end", "start")
    )
    overlaps_expr = f"max({end_expr}) OVER ({_PRECEDING_SPANS_WINDOW}) > start OR min({start_expr}) OVER ({_FOLLOWING_SPANS_WINDOW}) < end"
    mentions_df = derive(valid_df, clashes=overlaps_expr).filter(
        "kind != 'candidate' OR clashes IS NOT TRUE"
    )
    return mentions_df.select("key", "kind", "start", "end", "instance", "patterns")


def _run_detectors(docs: DataFrame) -> DataFrame:
    """Return every detector match, with its length in ``chars`` and the ``gap`` since that detector's previous match."""
    search_exprs = []
    for detector in _DETECTORS:
        values_expr = (
            f"if({detector.hint}, {regex_matches('text', detector.pattern)}, array())"
        )
        gaps_expr = (
            f"if(size(found) > 0, split(text, {literal(detector.pattern)}), array())"
        )
        search_exprs.append(
            let(
                "found",
                values_expr,
                struct(kind=literal(detector.kind), found="found", gaps=gaps_expr),
            )
        )
    texts_df = with_columns_evaluated_once(
        select_keyed_texts(docs), has_digit="text RLIKE '[0-9]'"
    )
    detector_results_df = texts_df.selectExpr(
        "key", f"inline(array({', '.join(search_exprs)}))"
    )
    match_expr = struct(
        place="i",
        value="value",
        gap="length(gaps[i])",
        before=f"lower(right(gaps[i], {CONTEXT_CHARS}))",
        after=f"lower(left(gaps[i + 1], {CONTEXT_CHARS}))",
    )
    matches_df = detector_results_df.selectExpr(
        "key", "kind", f"inline(transform(found, (value, i) -> {match_expr}))"
    )
    check_clauses = " ".join(
        f"WHEN {literal(detector.kind)} THEN {detector.check}"
        for detector in _DETECTORS
    )
    return project(
        matches_df,
        "key",
        "kind",
        "place",
        "gap",
        chars="length(value)",
        is_valid=f"CASE kind {check_clauses} END",
        instance="xxhash64(value)",
        patterns=_context_patterns_expr(),
    )


def _context_patterns_expr() -> str:
    """Build a SQL expression that hashes a mention's shape with the two preceding words, and with one word on each side.

    A word includes its trailing punctuation. A mention with no preceding word has no patterns.
    """
    shape_expr = "CASE WHEN contains(value, '@') THEN 'address' WHEN value RLIKE '[A-Za-z]' THEN 'code' ELSE 'number' END"
    preceding_words_expr = "reverse({})".format(
        regex_matches("before", r"\p{L}+\P{L}*")
    )
    next_word_expr = "regexp_extract(after, {}, 0)".format(literal(r"^\P{L}*\p{L}*"))
    patterns_expr = f"array(xxhash64(1, {shape_expr}, cues[0], get(cues, 1)), xxhash64(2, {shape_expr}, cues[0], {next_word_expr}))"
    return let(
        "cues", preceding_words_expr, f"if(size(cues) > 0, {patterns_expr}, array())"
    )


def _score_instances(mentions_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each ``instance`` that is a seed or matches a reliable pattern."""
    seeds_df = mentions_df.filter("kind != 'candidate'").select("instance", "kind")
    if config.known is not None:
        known_df = config.known.select("kind", "value").dropna()
        seeds_df = seeds_df.unionByName(
            project(known_df, "kind", instance="xxhash64(value)")
        )
    scores_df = staged(_select_top_kind(derive(seeds_df, confidence="1D"), "instance"))
    edges_df = staged(
        project(mentions_df, "instance", pattern="explode(patterns)").distinct()
    )
    n_scored = scores_df.count()
    for _ in range(config.iterations):
        reliable_patterns_df = staged(
            _score_patterns(edges_df, scores_df).filter(
                col("confidence") >= config.min_confidence
            )
        )
        propagated_df = lookup(edges_df, reliable_patterns_df, "pattern", "inner").drop(
            "pattern"
        )
        scores_df = staged(
            _select_top_kind(scores_df.unionByName(propagated_df), "instance")
        )
        n_before, n_scored = n_scored, scores_df.count()
        if n_scored == n_before:
            break
    return scores_df


def _score_patterns(edges_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return each pattern's top kind. Confidence is that kind's smoothed, weighted share of the distinct instances."""
    support_df = summarise(
        lookup(edges_df, scores_df, "instance"),
        "pattern",
        "kind",
        support="sum(confidence)",
        n="count(*)",
    )
    totals_df = summarise(
        support_df, "pattern", top="max(struct(support, kind))", n="sum(n)"
    )
    return project(
        totals_df,
        "pattern",
        kind="top.kind",
        confidence=f"top.support / (n + {CONFIDENCE_SMOOTHING})",
    )


def _select_top_kind(scores_df: DataFrame, group_col: str) -> DataFrame:
    return summarise(scores_df, group_col, top="max(struct(confidence, kind))").select(
        group_col, "top.*"
    )
