"""Organisation and source-level jobs: the unit hierarchy closure and the
row totals of all source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.operators.graph import ancestor_closure
from wardbook.operators.quality import table_counts
from wardbook.sources.tables import SOURCE_TABLES, Tables


def org_hierarchy_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ancestor-descendant pair of the organisation tree with its depth (0 = the unit itself)."""
    return ancestor_closure(Tables(spark, base_dir).org_units, "org_id", "parent_id")


ORG_HIERARCHY_CLOSURE_SQL = """
WITH RECURSIVE c(ancestor_id, descendant_id, depth, path) AS (
  SELECT org_id, org_id, 0, [org_id] FROM org_units
  UNION ALL
  SELECT p.org_id, c.descendant_id, c.depth + 1, list_append(c.path, p.org_id)
  FROM c JOIN org_units u ON u.org_id = c.ancestor_id JOIN org_units p ON p.org_id = u.parent_id
  WHERE NOT list_contains(c.path, p.org_id))
SELECT ancestor_id, descendant_id, CAST(min(depth) AS INT) AS depth FROM c GROUP BY 1, 2
"""


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row totals of all source tables (copies included), numbered in load order."""
    t = Tables(spark, base_dir)
    return table_counts([(name, getattr(t, name)) for name in SOURCE_TABLES])


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS id, '{n}' AS table_name, count(*) AS row_total FROM {n}" for i, n in enumerate(SOURCE_TABLES))
