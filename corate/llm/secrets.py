"""Secret scanning with known patterns and randomness tests, using only built-in Spark functions and no shuffle.

A *candidate* is a long run of key characters that is neither a plain word nor a plain number. Its encoding is the
smallest alphabet that contains all its characters. The candidate is read as digits of that alphabet and given three
tests that a generated key passes: chi-squared uniformity over eight bins, a runs test around the alphabet's midpoint,
and serial correlation.

Passing is weak evidence for a short string, because the tests then lack the power to reject ordinary text. Each
candidate therefore gets a p-value, the probability that ordinary text *of the same length* looks at least as random,
and the Benjamini-Hochberg procedure over a document's candidates decides which of them are reported.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.arrays import bind_once, make_struct
from corate.llm import corpus
from corate.llm.expressions import exclusive_scan

# Known secret patterns: an assignment to a credential-like name, a cloud access key id, and a long hexadecimal token.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_TOKEN_PATTERN = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")

CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"


class Encoding(NamedTuple):
    """An alphabet, and the minimum that each character of non-random text adds to the combined test statistic."""

    name: str
    alphabet: str
    text_excess: float


ENCODINGS = (
    Encoding("hex", string.digits + "abcdef", 1.5),
    Encoding("hex", string.digits + "ABCDEF", 1.5),
    Encoding("base32", string.ascii_uppercase + "234567", 0.7),
    Encoding("base36", string.digits + string.ascii_lowercase, 0.7),
    Encoding("base36", string.digits + string.ascii_uppercase, 0.7),
    Encoding(
        "base62", string.digits + string.ascii_uppercase + string.ascii_lowercase, 1.2
    ),
    Encoding(
        "base64",
        "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
        1.2,
    ),
    Encoding(
        "base64url",
        "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
        1.2,
    ),
)

_N_BINS = 8
# Critical values at a significance level of 1e-4: chi-squared with 7 degrees of freedom, and a two-sided z-score.
_MAX_CHI_SQUARED, _MAX_DEVIATE = 29.88, 3.89


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``doc_id`` and ``secret_spans`` per row, even for null or duplicate ids. Empty input returns no rows."""
    return docs.select(
        "doc_id",
        secret_spans(corpus.text_or_empty(), false_discovery_rate).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlaps. All rows, columns and nulls are preserved."""
    text = F.col("text")

    def redact(spans: Column) -> Column:
        prev_ends = exclusive_scan(spans["end"], lambda a, b: F.greatest(a, b))

        def rebuild_text(characters: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                return F.array_join(F.slice(characters, start + 1, end - start), "")

            def redact_segment(span: Column, prev_end: Column) -> Column:
                return F.when(
                    span["start"] >= prev_end,
                    F.concat(slice_text(prev_end, span["start"]), F.lit(marker)),
                )

            tail = slice_text(F.array_max(spans["end"]), F.size(characters))
            return F.concat(
                F.array_join(F.zip_with(spans, prev_ends, redact_segment), ""), tail
            )

        return F.when(
            F.size(spans) > 0, bind_once(F.split(text, ""), rebuild_text)
        ).otherwise(text)

    return docs.withColumn(
        "text",
        bind_once(secret_spans(corpus.text_or_empty(), false_discovery_rate), redact),
    )


def secret_spans(text: Column, false_discovery_rate: float = 0.01) -> Column:
    """Return the secrets in a text as an array of ``kind, start, end``, in code points with exclusive ends.

    The whole text is scanned regardless of length. The kinds are ``PATTERN_KINDS`` and ``random_<encoding>``. Spans of
    different kinds may overlap; they are sorted by start, with ties broken by kind in that order. An empty text has
    no spans.
    """

    def has_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def to_spans(matches: Column, order: int, kind: str | None) -> Column:
        def to_span(match: Column) -> Column:
            label = (
                F.lit(kind)
                if kind
                else F.concat(
                    F.lit("random_"), _detect_encoding(match["value"])["name"]
                )
            )
            return make_struct(
                start=match["start"],
                order=F.lit(order),
                kind=label,
                length=F.length(match["value"]),
            )

        return F.transform(matches, to_span)

    matches_by_kind = [
        F.filter(_find_matches(text, ASSIGNMENT_PATTERN), has_min_length),
        _find_matches(text, ACCESS_KEY_PATTERN),
        _find_matches(text, HEX_TOKEN_PATTERN),
    ]
    matches_by_kind.append(
        _benjamini_hochberg(
            _find_matches(text, CANDIDATE_PATTERN), false_discovery_rate
        )
    )
    sorted_spans = F.sort_array(
        F.concat(
            *map(
                to_spans,
                matches_by_kind,
                range(len(matches_by_kind)),
                [*PATTERN_KINDS, None],
            )
        )
    )
    return F.transform(
        sorted_spans,
        lambda s: make_struct(
            kind=s["kind"], start=s["start"], end=s["start"] + s["length"]
        ),
    )


def randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a token's ``chi_squared`` statistic and the z-scores of its ``runs`` and ``serial`` correlation tests."""
    n, base = F.length(token), F.length(alphabet)

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def compute_statistics(digits: Column) -> Column:
        def chi_squared_term(bin_index: Column) -> Column:
            low = F.floor(bin_index * base / _N_BINS)
            high = F.floor((bin_index + 1) * base / _N_BINS)
            expected = n * (high - low) / base
            return (
                F.size(F.filter(digits, lambda digit: (digit >= low) & (digit < high)))
                - expected
            ) ** 2 / expected

        mean = (base - 1) / 2
        variance = (base * base - 1) / 12
        adjacent_digits = F.slice(digits, 1, n - 1), F.slice(digits, 2, n)
        products = F.zip_with(*adjacent_digits, lambda a, b: (a - mean) * (b - mean))
        n_crossings = F.size(F.filter(products, lambda product: product < 0))
        return make_struct(
            chi_squared=array_sum(
                F.transform(F.lit(list(range(_N_BINS))), chi_squared_term)
            ),
            runs=(2.0 * n_crossings - (n - 1)) / F.sqrt(n - 1),
            serial=array_sum(products) / variance / F.sqrt(n - 1),
        )

    return bind_once(
        F.transform(
            F.split(token, ""), lambda character: F.instr(alphabet, character) - 1
        ),
        compute_statistics,
    )


def _text_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of this length looks at least as random, or 1 if any test fails."""

    def compute_p_value(stats: Column, text_excess: Column) -> Column:
        max_abs_z = F.greatest(F.abs(stats["runs"]), F.abs(stats["serial"]))
        passes_tests = (stats["chi_squared"] <= _MAX_CHI_SQUARED) & (
            max_abs_z <= _MAX_DEVIATE
        )
        # For ordinary text the sum is non-central chi-squared, so its square root is roughly normal with variance 1.
        statistic = stats["chi_squared"] + stats["runs"] ** 2 + stats["serial"] ** 2
        z_score = F.sqrt(statistic) - F.sqrt(text_excess * F.length(token) + _N_BINS)
        return F.when(passes_tests, bind_once(z_score, _normal_cdf)).otherwise(1.0)

    def p_value_for_encoding(encoding: Column) -> Column:
        return bind_once(
            randomness_tests(token, encoding["alphabet"]),
            lambda stats: compute_p_value(stats, encoding["text_excess"]),
        )

    return bind_once(_detect_encoding(token), p_value_for_encoding)


def _benjamini_hochberg(matches: Column, false_discovery_rate: float) -> Column:
    """Return the candidates that are significant under the Benjamini-Hochberg procedure."""

    def select_significant(scored: Column) -> Column:
        passing_p_values = F.filter(
            F.sort_array(scored["chance"]),
            lambda p, rank: p * F.size(scored) <= false_discovery_rate * (rank + 1),
        )
        return bind_once(
            F.array_max(passing_p_values),
            lambda cutoff: F.filter(scored, lambda x: x["chance"] <= cutoff),
        )["match"]

    candidates = F.filter(
        matches,
        lambda match: match["value"].rlike("[a-z][A-Z]|[0-9][A-Za-z]|[A-Za-z][0-9]"),
    )
    return bind_once(
        F.transform(
            candidates,
            lambda match: make_struct(
                match=match, chance=_text_p_value(match["value"])
            ),
        ),
        select_significant,
    )


def _detect_encoding(token: Column) -> Column:
    def match_encoding(encoding: Encoding) -> Column:
        fields = {name: F.lit(value) for name, value in encoding._asdict().items()}
        return F.when(~token.rlike(f"[^{encoding.alphabet}]"), make_struct(**fields))

    return F.coalesce(*map(match_encoding, ENCODINGS))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start`` and ``value`` of the leftmost non-overlapping matches, deriving starts from gap lengths."""

    def add_offsets(values: Column) -> Column:
        segment_lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(F.concat_ws("", gap, value)),
        )
        ends = F.slice(
            exclusive_scan(segment_lengths, lambda a, b: a + b), 2, F.size(values)
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: make_struct(start=end - F.length(value), value=value),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF with the logistic formula of Bowling et al., 2009."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z**3))
