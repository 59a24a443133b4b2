"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using built-in Spark functions.

A rolling hash is computed for each n-gram of ``gram`` words. From each ``window`` of consecutive hashes, the minimum
(the rightmost on a tie) is selected along with its position. Two texts that share ``gram + window - 1`` consecutive
words are guaranteed to share a selected hash within that passage. About ``2 / (window + 1)`` of the hashes are selected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.arrays import bind_once, index_range, make_struct

# Words are delimited by whitespace, except that each Chinese or Japanese character is a separate word.
WORD_PATTERN = r"[^\s\u2E80-\u9FFF]+|[\u2E80-\u9FFF]"


def fingerprint_documents(docs: DataFrame, gram: int = 4, window: int = 8) -> DataFrame:
    """Return ``doc_id`` and the ``winnow`` fingerprint (``prints``) of each row.

    Rows with a null or duplicate id are included. Empty input produces an empty result.
    """
    return docs.select("doc_id", winnow(F.col("text"), gram, window).alias("prints"))


def winnow(text: Column, gram: int = 4, window: int = 8) -> Column:
    """Return the fingerprint of a text as an array of ``hash`` and word ``position`` structs, in text order.

    The text is never truncated, and case and spacing are ignored. A text too short for a full n-gram or window yields a
    single entry computed from the available words. A null or blank text yields an empty array.
    """
    if not 1 <= gram <= 64 or window < 1:
        raise ValueError("a gram has 1 to 64 words, and a window at least one gram")
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    ngram_hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _rolling_hashes(hashes, gram),
    )
    return bind_once(ngram_hashes, lambda hashes: _window_minima(hashes, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    n_shared = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(n_shared, F.size(F.array_union(left["hash"], right["hash"]))),
        F.lit(1.0),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs, with hashes in hexadecimal."""
    return F.array_join(
        F.transform(
            fingerprint, lambda x: F.concat_ws(":", F.hex(x["hash"]), x["position"])
        ),
        ",",
    )


def _rolling_hashes(hashes: Column, gram: int) -> Column:
    """Compute the cyclic polynomial rolling hash of each n-gram.

    The usual update is ``rotate(h, 1) ^ rotate(outgoing, gram) ^ incoming``. Array functions cannot carry that state
    between elements, so the same values are computed by repeatedly doubling the n-gram length.
    """

    def rotate(value: Column, bits: int) -> Column:
        return F.shiftleft(value, bits).bitwiseOR(
            F.shiftrightunsigned(value, 64 - bits)
        )

    def hash_ngrams(n: int) -> Column:
        if n == 1:
            return hashes
        if n % 2:
            incoming = F.slice(hashes, n, F.size(hashes))
            return F.zip_with(
                hash_ngrams(n - 1),
                incoming,
                lambda head, last: rotate(head, 1).bitwiseXOR(last),
            )
        return _combine_with_lead(
            hash_ngrams(n // 2),
            n // 2,
            lambda head, tail: rotate(head, n // 2).bitwiseXOR(tail),
        )

    text_hash = F.aggregate(
        hashes, F.lit(0).cast("bigint"), lambda acc, x: rotate(acc, 1).bitwiseXOR(x)
    )
    ngram_hashes = F.slice(hash_ngrams(gram), 1, F.size(hashes) - gram + 1)
    return (
        F.when(F.size(hashes) > gram, ngram_hashes)
        .when(F.size(hashes) > 0, F.array(text_hash))
        .otherwise(hashes)
    )


def _window_minima(hashes: Column, window: int) -> Column:
    """Select the rightmost minimum hash of each sliding window, along with its position.

    The minima are computed by doubling. Positions are only looked up for windows that select a new minimum.
    """
    minima, span = hashes, 1
    while span < window:
        step = min(span, window - span)
        minima = _combine_with_lead(minima, step, lambda a, b: F.least(a, b))
        span = span + step

    def build_fingerprint(mins: Column) -> Column:
        def has_new_minimum(start: Column) -> Column:
            return ~mins[start].eqNullSafe(F.get(mins, start - 1)) | (
                mins[start] == hashes[start + (window - 1)]
            )

        def find_rightmost_minimum(start: Column) -> Column:
            from_end = F.array_position(
                F.reverse(F.slice(hashes, start + 1, window)), mins[start]
            ).cast("int")
            return make_struct(
                hash=mins[start],
                position=F.least(start + window, F.size(hashes)) - from_end,
            )

        n_windows = F.least(
            F.size(hashes), F.greatest(F.size(hashes) - window + 1, F.lit(1))
        )
        return F.transform(
            F.filter(index_range(n_windows), has_new_minimum), find_rightmost_minimum
        )

    return bind_once(minima, build_fingerprint)


def _combine_with_lead(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions ahead, or with null past the end of the array."""
    return bind_once(
        values,
        lambda arr: F.zip_with(arr, F.slice(arr, offset + 1, F.size(arr)), combine),
    )
