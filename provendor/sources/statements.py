"""Ad hoc SQL over the base tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from provendor.sources.schemas import BASE_TABLES
from provendor.sources.tables import Tables, find_table

# Matches what may precede the injected table CTEs: comments, EXPLAIN or DESCRIBE, and the query's own WITH keyword.
_STATEMENT_PREFIX_PATTERN = re.compile(
    r"""((?:\s|--[^\n]*|/\*.*?\*/
          |EXPLAIN\s+(?:(?:EXTENDED|FORMATTED|COST|CODEGEN)\b)?|DESC(?:RIBE)?\s+(?:QUERY\b)?)*)
        (WITH(?:\s+RECURSIVE)?\b)?(.*)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    parameters: Sequence[object] = (),
) -> DataFrame:
    """Run a query against the base tables, binding ``parameters`` to its ``?`` placeholders as literals.

    The query may be prefixed with ``EXPLAIN`` or ``DESCRIBE``; other commands are not supported. The tables are exposed
    as CTEs scoped to this statement, so the session's views are unaffected.
    """
    tables = Tables.read(spark, data_dir)
    table_dfs = {
        spec.name: tables[spec]
        for spec in BASE_TABLES
        if find_table(spark, data_dir, spec)
    }
    if not table_dfs:
        raise FileNotFoundError(f"No base tables in {data_dir}")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in table_dfs)
    prefix, with_keyword, body = _STATEMENT_PREFIX_PATTERN.fullmatch(
        statement.replace("{", "{{").replace("}", "}}")
    ).groups()
    with_clause = f"{with_keyword} {ctes}," if with_keyword else f"WITH {ctes}"
    query = f"TABLE {body}" if body.strip("; \n") in table_dfs else body
    return spark.sql(
        f"{prefix} {with_clause} {query}", args=list(parameters), **table_dfs
    )
