"""Decoding of electronic-form answers, all as native column expressions.

Option lists come as statements ``$VAL_OPTION["code"] = "label";``.  A
codebook turns them into ``(obj_id, code, label)`` rows; per-question maps are
built from it by aggregation (one small map per question, joined to the
answers on ``obj_id``), so no row leaves generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One option statement: $VAL_OPTION["code"] = "label";  (blanks around '=' optional)
OPTION_STATEMENT = r'\$VAL_OPTION\["([^"]*)"\]\s*=\s*"([^"]*)";'
WHOLE_NUMBER = r"^[0-9]+\z"


def option_arrays(script) -> tuple[Column, Column]:
    """Codes and labels of every statement of an option script, in text order (repeats kept)."""
    s = F.coalesce(script if isinstance(script, Column) else F.col(script), F.lit(""))
    pat = F.lit(OPTION_STATEMENT)
    return F.regexp_extract_all(s, pat, 1), F.regexp_extract_all(s, pat, 2)


def build_codebook(variables: DataFrame) -> DataFrame:
    """``(obj_id, code, label)``: one row per declared code, the later statement winning."""
    codes, labels = option_arrays("param_script")
    stmts = variables.select("obj_id", F.posexplode(F.arrays_zip(codes.alias("code"), labels.alias("label"))))
    return stmts.groupBy("obj_id", F.col("col.code").alias("code")).agg(
        F.max_by(F.col("col.label"), F.col("pos")).alias("label"))


def codebook_maps(codebook: DataFrame) -> DataFrame:
    """``(obj_id, options)`` with ``options`` a map from code to label."""
    return codebook.groupBy("obj_id").agg(F.map_from_entries(F.collect_list(F.struct("code", "label"))).alias("options"))


def statement_labels(variables: DataFrame) -> DataFrame:
    """``(obj_id, statements)``: labels of all statements in script order, for positional decoding."""
    _, labels = option_arrays("param_script")
    return variables.select("obj_id", labels.alias("statements"))


def lookup(options: Column, code: Column) -> Column:
    return F.try_element_at(options, code)


def decode_choice(text: Column, statements: Column) -> Column:
    """Positional decoding: label of the (k+1)-th statement, k the number before any '^';
    ': ' plus the note after '^' is appended; NULL when k is not a whole number or out of range."""
    k = F.trim(F.substring_index(text, "^", 1))
    idx = F.when(k.rlike(WHOLE_NUMBER), F.try_add(k.try_cast("int"), F.lit(1)))
    label = F.try_element_at(statements, idx)
    note = F.when(text.contains("^"), F.substr(text, F.instr(text, "^") + 1))
    return F.when(note.isNotNull() & label.isNotNull(), F.concat(label, F.lit(": "), note)).otherwise(label)


def decode_multi(text: Column, options: Column) -> Column:
    """'|'-separated codes to labels joined by ', '; unknown (trimmed) parts kept."""
    parts = F.split(text, F.lit("\\|"))
    return F.array_join(F.transform(parts, lambda p: F.coalesce(lookup(options, F.trim(p)), F.trim(p))), ", ")


def decode_with_note(part: Column, options: Column) -> Column:
    """One answer part: trimmed code to its label, or 'Unknown(code)'; a note after the first '^'
    is appended as ' : note'."""
    code = F.trim(F.substring_index(part, "^", 1))
    label = F.coalesce(lookup(options, code), F.concat(F.lit("Unknown("), code, F.lit(")")))
    note = F.substr(part, F.instr(part, "^") + 1)
    return F.when(part.contains("^"), F.concat(label, F.lit(" : "), note)).otherwise(label)


def decode_pairs(text: Column, options: Column) -> Column:
    """Each '|' part 'code^count' becomes 'label = count' (unknown codes kept), joined by ', '."""
    parts = F.split(text, F.lit("\\|"))

    def one(p):
        code = F.trim(F.substring_index(p, "^", 1))
        count = F.when(p.contains("^"), F.substr(p, F.instr(p, "^") + 1)).otherwise(F.lit(""))
        return F.concat(F.coalesce(lookup(options, code), code), F.lit(" = "), count)
    return F.array_join(F.transform(parts, one), ", ")


def max_code(text: Column, ignore: Column | None = None) -> Column:
    """Largest whole-number part of a '|' list (optionally ignoring one value), 0 if none."""
    parts = F.transform(F.split(text, F.lit("\\|")), lambda p: F.trim(p))
    nums = F.transform(F.filter(parts, lambda p: p.rlike(WHOLE_NUMBER)), lambda p: p.try_cast("int"))
    if ignore is not None:
        nums = F.filter(nums, lambda n: ~n.eqNullSafe(ignore))
    nums = F.filter(nums, lambda n: n.isNotNull())
    return F.coalesce(F.array_max(nums), F.lit(0))


def last_json_field(text: Column, field: str) -> Column:
    """Text value of the last occurrence of ``"field": "..."`` in JSON-like text, '' when absent."""
    pat = F.lit(r'"' + field + r'"\s*:\s*"([^"]*)"')
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), pat, 1)
    return F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(""))


BODY_ROWS_SCHEMA = "struct<body: array<array<string>>>"


def is_one_json_value(text: Column) -> Column:
    """Whether nothing follows the first JSON value; the parser itself stops reading behind it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def json_body_rows(text: Column) -> Column:
    """Items of the ``body`` array of a JSON object as an array of string arrays; NULL if unparseable."""
    return F.when(is_one_json_value(text), F.from_json(text, BODY_ROWS_SCHEMA)["body"])


def map_terminology(df: DataFrame, mapping: DataFrame, keys: list[str], code_col: str,
                    default: str = "-") -> DataFrame:
    """Attach a terminology code by (question[, label]) keys; unmapped rows get ``default``.

    The mapping is a reference table; it is joined with a size check before
    any broadcast (``broadcast_small``) and NULL keys never match.
    """
    from wardbook.operators.relational import broadcast_small
    m = broadcast_small(mapping.select(*keys, code_col).dropDuplicates(keys))
    return df.join(m, list(keys), "left").withColumn(code_col, F.coalesce(F.col(code_col), F.lit(default)))
