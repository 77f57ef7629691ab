"""Document fingerprints as FracMinHash sketches (Irber et al., 2022), using only built-in Spark functions.

A sketch is the sorted array of all distinct shingle hashes in the lowest ``1 / scale`` of the hash range. It grows with
the text, and every sketch samples the same shingles. The containment of a short text in a very long one can therefore
be estimated from the two sketches, and the sketch of several texts is the union of their sketches.

A very short text may have no hash below the threshold: at the default scale, this affects half of the texts with up to
five words and one in 64 with ten. Its sketch is then empty, as for a text without words, and carries no information.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    lower,
    lpad,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

DEFAULT_SCALE = 2

# Hashes use 63 bits so that they sort identically as Spark's signed longs and as hexadecimal strings.
_HASH_RANGE = 2**63


def sketch(
    text: Column | str, shingle_words: int = 5, scale: int = DEFAULT_SCALE
) -> Column:
    """Compute the sketch of the full text from its lowercased word shingles.

    A text with fewer than ``shingle_words`` words forms one shingle. A null or blank text has an empty sketch.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(_: Column, start: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(
                    *(get(words, start + offset) for offset in range(shingle_words))
                ),
                1,
            )

        return transform(
            F.slice(words, 1, greatest(size(words) - (shingle_words - 1), lit(1))),
            hash_shingle_at,
        )

    word_hashes = transform(_words(text), lambda word: xxhash64(word))
    return rescale_sketch(_evaluate_once(word_hashes, hash_shingles), scale)


def sketch_documents(
    documents: DataFrame, shingle_words: int = 5, scale: int = DEFAULT_SCALE
) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``, replacing any existing column of that name.

    Rows are processed independently, so duplicate rows, nulls in other columns and empty input pass through.
    """
    return documents.withColumn("sketch", sketch("text", shingle_words, scale))


def rescale_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample an array of hashes, such as a sketch built at a finer scale, to a sketch at ``scale``."""
    return sort_array(
        array_distinct(
            F.filter(hashes, lambda value: value <= _HASH_RANGE // scale - 1)
        )
    )


def merge_sketches(
    left: Column | str, right: Column | str, scale: int = DEFAULT_SCALE
) -> Column:
    """Return the union of two sketches at ``scale``. Both must have been built at that scale or a finer one."""
    return rescale_sketch(concat(left, right), scale)


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of the query text's shingles that also occur in the reference text, from 0 to 1.

    Only the sketches are compared, so identical sketches always give 1. An empty sketch is contained only in another
    empty sketch, and neither result says anything about the underlying text. A null sketch gives null.
    """
    containment = try_divide(
        array_size(array_intersect(query, reference)), array_size(query)
    )
    return when(
        array_size(query) == 0, (array_size(reference) == 0).cast("double")
    ).otherwise(containment)


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Estimate the containment of each ``text`` in its ``edited`` version and in the next document.

    ``revisions`` comes from ``sketch_documents``, with ``edited`` and ``next_sketch`` added. Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints in hex, and the containments ``near_edited`` and ``near_next``.
    A null text or sketch is treated as empty. Rows are processed independently, so null ids, duplicate ids and empty
    input pass through. Other columns are ignored.
    """
    text, edited = (coalesce(name, lit("")) for name in ("text", "edited"))
    return revisions.withColumn("edited_sketch", sketch(edited)).select(
        "doc_id",
        length(text).cast("long").alias("n_chars"),
        sha2(edited, 256).alias("edited_sha256"),
        sketch_to_hex("sketch").alias("fingerprint"),
        sketch_to_hex("edited_sketch").alias("edited_fingerprint"),
        estimate_containment("sketch", "edited_sketch").alias("near_edited"),
        estimate_containment("sketch", coalesce("next_sketch", array())).alias(
            "near_next"
        ),
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as a string of 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _words(text: Column | str) -> Column:
    return array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")


def _evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return get(transform(array(value), lambda bound_value: func(bound_value)), 0)
