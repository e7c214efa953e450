"""Filter pages by URL, applying explicit rules first and then logistic regression on hashed character n-grams.

The model is trained on a small table of labelled URLs. Its fixed-size weight vector is embedded in the query as a
literal, so scoring uses only built-in functions and requires no shuffle, regardless of host skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from campuslake.functions.quoting import literal
from campuslake.llm.expressions import (
    with_columns_evaluated_once,
    constant,
    let,
    struct,
    index_range,
)
from campuslake.operators.frames import derive, project

NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        host_condition = (
            f"host = {literal(self.host)} OR endswith(host, {literal('.' + self.host)})"
        )
        return f"({host_condition}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket. Positive weights increase the block probability."""

    weights: tuple[float, ...]
    intercept: float

    @property
    def probability(self) -> str:
        """SQL expression for the probability that a row's ``host`` and ``path`` should be blocked."""
        weight_expr = f"{constant(self.weights, 'array<double>')}[pmod(hash(gram), {len(self.weights)})]"
        return f"1 / (1 + exp(-aggregate({_hashed_ngrams_expr()}, {self.intercept!r}D, (total, gram) -> total + {weight_expr})))"


def train(
    labelled_urls: DataFrame, num_features: int = 2**15, reg_param: float = 0.002
) -> UrlModel:
    """Fit an L2-regularised model on all rows, using ``url`` and the boolean label ``blocked``.

    Unlabelled rows are ignored, and duplicate rows add weight. Both classes must be present.
    """
    examples = _with_host_and_path(
        project(labelled_urls, "url", label="double(blocked)").filter(
            "label IS NOT NULL"
        )
    )
    if examples.select("label").distinct().count() != 2:
        raise ValueError("Training needs both blocked and allowed URLs")
    # HashingTF assigns a number to the same bucket as pmod(hash(...)) does in SQL.
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features
    )
    features = hashing_tf.transform(
        project(examples, "label", grams=_hashed_ngrams_expr())
    )
    model = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=30
    ).fit(features)
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), float(model.intercept)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lowercased, and the path
    continues to ``?`` or ``#``. A null ``url``, or one without ``://``, is classified with an empty host and path.
    The longest matching rule applies, with ties going to the first listed. If none matches, ``rule`` is null and
    the model blocks URLs that score above the threshold. Duplicate rows and null ids are preserved, and empty input
    produces an empty result. Rules compile to one expression, so they suit hundreds of overrides, not a blocklist.
    """
    parsed_urls = _with_host_and_path(pages.select("page_id", "url")).drop("url")
    when_clauses = (
        f"WHEN {rule.fits} THEN {struct(rule=literal(str(rule)), verdict=literal(rule.verdict))}"
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    no_match_expr = struct(rule="string(NULL)", verdict="string(NULL)")
    rule_expr = f"CASE {' '.join(when_clauses)} WHEN true THEN {no_match_expr} END"
    return project(
        with_columns_evaluated_once(
            parsed_urls, ruling=rule_expr, block_probability=model.probability
        ),
        "page_id",
        "host",
        "path",
        rule="ruling.rule",
        verdict=f"coalesce(ruling.verdict, if(block_probability > {threshold!r}D, 'block', 'allow'))",
        block_probability="block_probability",
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    return derive(
        df,
        host=f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')",
        path=path,
    )


def _hashed_ngrams_expr() -> str:
    """Build a SQL expression for the distinct hashed n-grams, treating host and path n-grams as separate features.

    All digits are normalised to 0 so the model does not overfit to page numbers in its small training set.
    """
    part_exprs = []
    for part in ("host", "path"):
        normalised = f"regexp_replace(lower({part}), '[0-9]', '0')"
        ngram_exprs = []
        for length in NGRAM_LENGTHS:
            ngram = ", ".join(f"chars[i + {offset}]" for offset in range(length))
            ngram_exprs.append(
                f"transform({index_range(f'size(chars) - {length - 1}')}, i -> xxhash64('{part}', {ngram}))"
            )
        part_exprs.append(
            let(
                "chars", f"split({normalised}, '')", f"concat({', '.join(ngram_exprs)})"
            )
        )
    return f"array_distinct(concat({', '.join(part_exprs)}))"
