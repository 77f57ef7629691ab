"""Remove exact and near-duplicate lines across a corpus.

Identical lines are deduplicated first, so ``line_links`` processes each distinct line only once. A second scan then
locates every occurrence of the lines that have an exact or near duplicate.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from provendor.llm.batches import configure_arrow_batch_size
from provendor.llm.buckets import bloom_prefilter
from provendor.llm.components import connected_components
from provendor.llm.line_links import near_links
from provendor.llm.segment_index import KEYS_PER_CELL
from provendor.llm.segments import LineSimilarity
from provendor.sources.scratch import releases_scratch, stage

# Composite key of a line occurrence. The text hash distinguishes rows with the same id.
_LINE_KEY_COLUMNS = ("doc_id", "text_hash", "line_no")
_DIGEST_COLUMNS = ["digest_low", "digest_high"]
_WHITESPACE = " \t\r\f\v"

# Broadcast the line numbers to remove up to this size. Above it, the join shuffles the documents once.
_MAX_BROADCAST_BYTES = 2**25
_BYTES_PER_ROW = 128


@releases_scratch
def repeated_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    slice_size: int = 1024,
    cell_keys: int = KEYS_PER_CELL,
) -> DataFrame:
    """Return each duplicate line's ``doc_id``, ``text_hash``, zero-based ``line_no`` and ``first`` occurrence.

    Text is split on line feeds, and surrounding whitespace is ignored. Transitively matching lines form a cluster,
    whose first member by ``doc_id`` and line number is the original. Blank lines are excluded. A task compares at most
    about twice ``slice_size`` lines at a time and indexes about ``cell_keys`` segments; neither affects the result.

    Lines are compared in full, regardless of length. Comparison time is proportional to line length times the shift
    caused by insertions for near duplicates, and to line length times the maximum edit distance otherwise.
    """
    configure_arrow_batch_size(documents.sparkSession)
    # Wrapping the key in a generator makes Spark hash each text once rather than once per line.
    texts = documents.select(inline(array(struct(*_row_key_columns()))), "text")
    exploded = texts.select(
        *_LINE_KEY_COLUMNS[:2], posexplode(split("text", "\n")).alias("line_no", "line")
    )
    occurrences = exploded.withColumn("line", _trim_line(col("line"))).filter(
        "line != ''"
    )
    clusters = _find_duplicate_clusters(occurrences, similarity, slice_size, cell_keys)
    matched_lines = bloom_prefilter(
        _add_digest_columns(occurrences), clusters, col(_DIGEST_COLUMNS[0])
    ).join(clusters, _DIGEST_COLUMNS)
    members = stage(matched_lines.select(*_LINE_KEY_COLUMNS, "class"), bulky=True)
    first_occurrences = stage(
        members.groupBy("class").agg(F.min(struct(*_LINE_KEY_COLUMNS)).alias("first"))
    )
    return (
        members.join(first_occurrences, "class")
        .filter(struct(*_LINE_KEY_COLUMNS) != col("first"))
        .drop("class")
    )


@releases_scratch
def remove_repeated_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    list_in: str | None = None,
) -> DataFrame:
    """Remove ``repeated_lines`` from each full ``text``. ``list_in`` optionally names a column for their line numbers.

    All rows are returned with their other columns unchanged. Remaining lines, including blank ones, are preserved
    verbatim and in order. Null text stays null. Rows with the same id and text get the same result, rows with a null
    id sort first, and empty input produces an empty result.
    """
    duplicates_by_doc = repeated_lines(documents, similarity).groupBy(
        struct("doc_id", "text_hash").alias("row_key")
    )
    removals = stage(
        duplicates_by_doc.agg(sort_array(collect_set("line_no")).alias("numbers"))
    )
    (estimated_bytes,) = removals.agg(
        zeroifnull(F.sum(_BYTES_PER_ROW + 4 * size("numbers")))
    ).first()
    removals = (
        broadcast(removals) if estimated_bytes <= _MAX_BROADCAST_BYTES else removals
    )
    row_key = struct(*_row_key_columns()).alias("row_key")
    joined = documents.select(row_key, struct("*").alias("row")).join(
        removals, "row_key", "left"
    )
    line_numbers = coalesce("numbers", array().cast("array<int>"))
    columns = {name: col("row")[name] for name in documents.columns}
    columns["text"] = _remove_lines(columns["text"], line_numbers)
    if list_in:
        columns[list_in] = line_numbers
    return joined.select(*(column.alias(name) for name, column in columns.items()))


@releases_scratch
def _find_duplicate_clusters(
    placed: DataFrame, similarity: LineSimilarity, slice_size: int, cell_keys: int
) -> DataFrame:
    """Return the digest and cluster id (``class``) of each distinct line that has an exact or near duplicate."""
    distinct_lines = placed.groupBy("line").agg((count("*") > 1).alias("is_copied"))
    lines_with_ids = distinct_lines.withColumns(
        {"id": monotonically_increasing_id(), "length": length("line")}
    )
    lines = stage(_add_digest_columns(lines_with_ids), bulky=True)
    edges = near_links(
        lines.select("id", "line", "length"), similarity, slice_size, cell_keys
    )
    components = connected_components(edges)
    duplicates = lines.join(
        components, lines["id"] == components["node"], "left"
    ).filter("is_copied OR node IS NOT NULL")
    return stage(
        duplicates.select(*_DIGEST_COLUMNS, coalesce("component", "id").alias("class")),
        bulky=True,
    )


def _row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def _trim_line(line: Column) -> Column:
    """Trim only lines with leading or trailing whitespace, because Spark's trim scans the entire string."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE)
    )
    return when(is_padded, btrim(line, lit(_WHITESPACE))).otherwise(line)


def _add_digest_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: xxhash64(lit(seed), "line") for seed, name in enumerate(_DIGEST_COLUMNS)}
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return when(
        size(line_numbers) > 0,
        get(transform(array(split(text, "\n")), join_remaining_lines), 0),
    ).otherwise(text)
