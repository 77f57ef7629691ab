"""Extract the main text of web pages by labelling their block sequences with a conditional random field (CRF)."""

from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from provendor.llm.batches import Batches, configure_arrow_batch_size
from provendor.llm.crf import LinearChainCRF
from provendor.llm.html_blocks import parse_blocks
from provendor.llm.sampling import bounded_sample

_SEQUENCE_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "steps": pa.list_(pa.int32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> LinearChainCRF:
    """Train a CRF on a hash-based sample of at most ``max_pages`` distinct (``html``, ``main_text``) rows.

    ``main_text`` has one line per block to keep; null means no blocks. A model trained on empty input keeps nothing.
    """
    parallelism = labelled_pages.sparkSession.sparkContext.defaultParallelism
    sample = bounded_sample(labelled_pages.select("html", "main_text"), max_pages)
    schema = "features array<array<string>>, steps array<int>, labels array<boolean>"
    return LinearChainCRF.fit(
        sample.repartition(min(parallelism, max_pages))
        .mapInArrow(_build_training_sequences, schema)
        .toArrow()
    )


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of the full ``html``, one per line in document order.

    Null or empty pages, and pages without main content, produce an empty string. Rows are processed independently, so
    duplicate rows, nulls in other columns and empty DataFrames pass through.
    """

    def extract_page_text(html: str | None) -> str:
        blocks = parse_blocks(html)
        return "\n".join(
            block.text
            for block, is_main in zip(blocks, model.decode(blocks), strict=True)
            if is_main
        )

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py()) for html in html_batch], pa.string()
        )

    configure_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf("html"))


def _build_training_sequences(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [_build_training_sequence(**page) for page in batch.to_pylist()],
            _SEQUENCE_SCHEMA,
        )


def _build_training_sequence(
    html: str | None, main_text: str | None
) -> dict[str, list]:
    """Label blocks by sequence alignment with the lines of ``main_text``, since a menu or teaser may repeat a line."""
    blocks = parse_blocks(html)
    matcher = SequenceMatcher(
        None,
        [block.text for block in blocks],
        (main_text or "").split("\n"),
        autojunk=False,
    )
    main_indices = {
        match.a + offset
        for match in matcher.get_matching_blocks()
        for offset in range(match.size)
    }
    return {
        "features": [block.features for block in blocks],
        "steps": [block.step for block in blocks],
        "labels": [i in main_indices for i in range(len(blocks))],
    }
