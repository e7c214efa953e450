"""SQL expression builders and DataFrame helpers for document-level processing."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from campuslake.functions.quoting import literal
from campuslake.operators import skew
from campuslake.operators.frames import project, summarise
from campuslake.operators.joins import JoinType, lookup

# Document join key. It is never null, distinguishes different texts with the same ID, and sorts by ID with nulls
# last. Rows with the same ID and text are duplicates of one document. Its fields are declared nullable to match the
# schema read from Parquet; otherwise joins would cast the key and lose its partitioning.
_KEY_FIELDS = {
    "unnamed": "doc_id IS NULL",
    "id": "doc_id",
    "text_hash": "xxhash64(text)",
}
DOCUMENT_KEY = "struct({})".format(
    ", ".join(f"if(true, {expr}, NULL) AS {name}" for name, expr in _KEY_FIELDS.items())
)

# At most about 130 MB as a hash table.
BLOOM_FILTER_WORDS = 1 << 22


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select each document's ``key`` and ``text``, replacing null text with an empty string."""
    return project(docs_df, key=DOCUMENT_KEY, text="coalesce(text, '')")


def pack_documents(docs_df: DataFrame) -> DataFrame:
    """Add ``key`` and nest the input columns in a ``document`` struct to avoid clashes with intermediate columns."""
    return project(docs_df, key=DOCUMENT_KEY, document="struct(*)")


def skew_join_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: JoinType = "left"
) -> DataFrame:
    """Join documents to findings (at most one row per ``key``), handling skew from heavily duplicated documents.

    Detecting hot keys requires reading every text. A hot key implies a hot ID, so the IDs are checked first.
    """
    if skew.is_broadcastable(findings_df) or not skew.hot_keys(
        project(docs_df, id="key.id"), "id"
    ):
        return docs_df.join(findings_df, "key", how)
    return lookup(docs_df, findings_df, "key", how)


def bloom_filter_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter documents with a Bloom filter on the keys in ``keys_df``, so that a join need not shuffle all texts.

    The filter is broadcast as at most ``BLOOM_FILTER_WORDS`` rows of 64 bits. The false positive rate climbs beyond
    about 30 million keys, but there are no false negatives.
    """
    word_expr = f"pmod(xxhash64(key), {BLOOM_FILTER_WORDS})"
    bits_expr = " | ".join(
        f"shiftleft(1L, shiftright(hash(key), {shift}) & 63)" for shift in (0, 6, 12)
    )
    bloom_filter_df = summarise(
        project(keys_df, word=word_expr, bits=bits_expr),
        "word",
        set_bits="bit_or(bits)",
    )
    joined_df = project(docs_df, "*", word=word_expr, bits=bits_expr).join(
        broadcast(bloom_filter_df), "word"
    )
    return joined_df.filter("bits & set_bits = bits").select(*docs_df.columns)


def with_columns_evaluated_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated once per row.

    The optimizer inlines a plain projection into downstream filters and lambda functions, which would re-tokenize
    the text for every word. A generator acts as an optimization barrier.
    """
    return df.selectExpr("*", f"inline(array({struct(**columns)}))")


def struct(**fields: str) -> str:
    """Build a ``named_struct`` expression from field names and SQL expressions."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def let(name: str, value: str, body: str) -> str:
    """Build an expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def index_range(count: str) -> str:
    """Build an expression for the array 0, 1, ..., count - 1, which is empty unless ``count`` is positive."""
    return f"if({count} > 0, sequence(0, {count} - 1), array())"


def regex_matches(text: str, pattern: str) -> str:
    """Build an expression that extracts all non-overlapping matches of ``pattern``, from left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, 0)"


def constant(value: object, data_type: str) -> str:
    """Encode nested lists and dictionaries as an expression that the optimizer constant-folds into one literal."""
    return f"from_json({literal(json.dumps(value, separators=(',', ':')))}, {literal(data_type)})"
