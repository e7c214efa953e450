"""Document quality rules, with failures recorded as a bitmask.

``compute_quality_metrics`` scans each text once and records its metrics and one bit per failed rule. Policies are
versioned bitmasks, so stored metrics are enough to evaluate a policy or measure each rule's impact without
rereading the texts. Only built-in functions are used, and only the ablation requires a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from campuslake.functions.quoting import literal
from campuslake.llm.expressions import (
    with_columns_evaluated_once,
    let,
    regex_matches,
    struct,
    index_range,
)
from campuslake.operators.frames import derive, project, summarise

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * dup_line_chars > 50 * line_chars",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "letterless_words": "100 * n_letterless_words > 30 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that reject a document. Published versions are immutable to keep runs reproducible."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.rules or not set(self.rules) <= set(RULES):
            raise ValueError(
                f"A policy needs some of the rules {', '.join(RULES)}; got {self.rules}"
            )

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    @property
    def passes(self) -> str:
        """SQL predicate that is true for metrics rows that pass this policy."""
        return f"(failure_bits & {self.mask} = 0)"


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "word_length",
        "letterless_words",
        "shouting",
    ),
)
STRICT_POLICY = QualityPolicy(
    3,
    (
        *STANDARD_POLICY.rules,
        "bullet_lines",
        "trailing_off",
        "unfinished_lines",
        "too_long",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics over the full ``text``, and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text has 0 for every metric
    and fails only ``too_short``. A metric exactly at its threshold passes. Duplicate rows and null ids get no
    special handling. Empty input returns an empty result.
    """
    texts_df = project(docs, "doc_id", text="coalesce(text, '')")
    return _with_quality_metrics(texts_df).select(
        "doc_id", *_METRIC_EXPRS, "failure_bits"
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the metrics, overwriting any values from an earlier policy."""
    return derive(metrics_df, kept=policy.passes, policy_version=str(policy.version))


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns. See ``compute_quality_metrics`` for edge cases."""
    texts_df = project(docs, document="struct(*)", text="coalesce(text, '')")
    return _with_quality_metrics(texts_df).filter(policy.passes).select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each rule's failure count, and the documents and words the policy would keep with and without the rule.

    The metrics are pre-aggregated by ``failure_bits``, and all totals are computed from that result.
    """
    counts_df = summarise(
        metrics_df, "failure_bits", documents="count(*)", words="sum(n_words)"
    )

    def passing_sum_expr(col_name: str, mask: int) -> str:
        return f"coalesce(sum(if(failure_bits & {mask} = 0, {col_name}, 0)), 0)"

    rule_exprs = (
        struct(
            rule=literal(name),
            in_policy=literal(name in policy.rules),
            documents_failed=f"{passing_sum_expr('documents', 0)} - {passing_sum_expr('documents', bit)}",
            documents_kept_with=passing_sum_expr("documents", policy.mask | bit),
            documents_kept_without=passing_sum_expr("documents", policy.mask & ~bit),
            words_kept_with=passing_sum_expr("words", policy.mask | bit),
            words_kept_without=passing_sum_expr("words", policy.mask & ~bit),
        )
        for name, bit in RULE_BITS.items()
    )
    return summarise(counts_df, rules=f"array({', '.join(rule_exprs)})").selectExpr(
        "inline(rules)"
    )


def _with_quality_metrics(texts_df: DataFrame) -> DataFrame:
    split_df = with_columns_evaluated_once(
        texts_df,
        words=regex_matches("text", r"\S+"),
        lines=_matching_lines_expr(r"\S", r"split(text, '\n')"),
    )
    failure_bits_expr = " + ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    metrics_df = with_columns_evaluated_once(
        split_df, **{name: f"bigint({expr})" for name, expr in _METRIC_EXPRS.items()}
    )
    return derive(metrics_df, failure_bits=failure_bits_expr)


def _matching_lines_expr(pattern: str, lines_expr: str = "lines") -> str:
    return f"filter({lines_expr}, line -> line RLIKE {literal(pattern)})"


def _repeated_word_count_expr() -> str:
    """Build a SQL expression that counts the words covered by trigrams occurring more than once.

    Sorting the trigram hashes finds the few candidate duplicates. Only those are then sorted by their text, so
    hash collisions cannot affect the count.
    """

    def adjacent_duplicates_expr(array_expr: str, field: str = "") -> str:
        return f"filter({index_range(f'size({array_expr}) - 1')}, i -> {array_expr}[i]{field} = {array_expr}[i + 1]{field})"

    # Pack the trigram's hash into the upper 32 bits and its position into the lower 32 bits.
    packed_hash_expr = (
        "shiftleft(bigint(hash(words[i], words[i + 1], words[i + 2])), 32) | i"
    )
    sorted_hashes_expr = f"sort_array(transform({index_range('size(words) - 2')}, i -> {packed_hash_expr}))"
    hash_matches_expr = f"filter({index_range('size(tagged) - 1')}, i -> shiftright(tagged[i] ^ tagged[i + 1], 32) = 0)"
    candidates_expr = f"array_distinct(flatten(transform({hash_matches_expr}, i -> array(tagged[i], tagged[i + 1]))))"
    phrase_expr = "concat_ws(' ', words[at], words[at + 1], words[at + 2])"
    trigram_expr = let(
        "at", f"int(tag & {2**31 - 1})", struct(phrase=phrase_expr, at="at")
    )
    sorted_trigrams_expr = let(
        "tagged",
        sorted_hashes_expr,
        f"sort_array(transform({candidates_expr}, tag -> {trigram_expr}))",
    )
    starts_expr = f"flatten(transform({adjacent_duplicates_expr('sorted', '.phrase')}, i -> array(sorted[i].at, sorted[i + 1].at)))"
    return let(
        "sorted",
        sorted_trigrams_expr,
        f"size(array_distinct(flatten(transform({starts_expr}, at -> sequence(at, at + 2)))))",
    )


def _match_count_expr(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"


def _line_ending_count_expr(pattern: str) -> str:
    return rf"size(filter(lines, line -> right(trim(TRAILING ' \t\r' FROM line), 3) RLIKE {literal(pattern)}))"


_METRIC_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": _match_count_expr("[#*$%&|<>]"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _repeated_word_count_expr(),
    "n_letterless_words": r"size(filter(words, word -> (word < 'a' OR word >= '{') AND word NOT RLIKE r'\pL'))",
    "n_capitals": _match_count_expr(r"\p{Lu}"),
    "n_lines": "size(lines)",
    "line_chars": "length(concat_ws('', lines))",
    "dup_line_chars": "length(concat_ws('', lines)) - length(concat_ws('', array_distinct(lines)))",
    "n_bullet_lines": "size({})".format(_matching_lines_expr(r"^\s*[-*•‣◦]")),
    "n_ellipsis_lines": _line_ending_count_expr(r"(\.\.\.|…)$"),
    "n_finished_lines": _line_ending_count_expr("[.!?。！？\"'”»]$"),
}
