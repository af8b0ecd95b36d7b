"""Row-level conforming and cleansing operators.

All rules become native expressions (``when`` chains, ``rlike``, map
lookups), so they run inside generated code, not row by row in worker processes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None,
            constants: Mapping[str, object] | None = None) -> DataFrame:
    """Rename (``renames`` maps a source column to its target name), reorder, drop, cast
    (``try_cast``: bad values become NULL) and add constant or missing columns so that ``df`` has
    exactly ``schema``."""
    renames = renames or {}
    constants = constants or {}
    src = {renames.get(c, c): c for c in df.columns}
    out = []
    for field in schema.fields:
        if field.name in constants:
            out.append(F.lit(constants[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in src:
            out.append(F.col(src[field.name]).try_cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def fill_sentinels(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL (and, for text, blank) values replaced by an output sentinel such as '-' or 0."""
    out = df
    for c, v in defaults.items():
        col = F.col(c)
        missing = col.isNull() | (F.trim(col) == "") if isinstance(v, str) else col.isNull()
        out = out.withColumn(c, F.when(missing, F.lit(v)).otherwise(col))
    return out


def null_sentinels(df: DataFrame, markers: Mapping[str, Sequence[object]]) -> DataFrame:
    """Marker values (e.g. '-', '', a 1000-01-01 date) replaced by a real NULL."""
    out = df
    for c, values in markers.items():
        out = out.withColumn(c, F.when(~F.col(c).isin(list(values)), F.col(c)))
    return out


def map_codes(code: Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Code to label through a literal map; unknown codes take ``default`` (the code itself if None)."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, code), default if default is not None else code)


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching rule wins; ``rules`` are (predicate, label) in priority order."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """True when the text contains any of the words (case as given)."""
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | text.startswith(p)
    return cond


def reject(value: Column, *bad: Column) -> Column:
    """``value`` unless any of the rejection predicates holds (then NULL)."""
    cond = F.lit(False)
    for b in bad:
        cond = cond | F.coalesce(b, F.lit(False))
    return F.when(~cond, value)


def route_by_prefix(order_id: Column, routes: Sequence[tuple[str, str]], default: str) -> Column:
    """System that recorded an id, by id prefix (first matching prefix wins)."""
    return classify([(order_id.startswith(p), name) for p, name in routes], default)


def coerce_numeric(df: DataFrame, col: str, scale: int = 0, drop_invalid: bool = True) -> DataFrame:
    """Parse text to a decimal rounded half to even; unparseable rows dropped (or NULL)."""
    parsed = F.bround(F.trim(F.col(col).cast("string")).try_cast("decimal(38,10)"), scale)
    out = df.withColumn(col, parsed.cast(f"decimal(38,{scale})"))
    return out.where(F.col(col).isNotNull()) if drop_invalid else out


def as_reversal(df: DataFrame, is_return: Column, amounts: Sequence[str]) -> DataFrame:
    """Returns re-enter a fact with negated amounts; quantities are left as they are."""
    out = df
    for c in amounts:
        out = out.withColumn(c, F.when(is_return, -F.col(c)).otherwise(F.col(c)))
    return out
