"""Clinical terminology codes of form answers and test codes of lab items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.forms import decode_choice, lookup, map_terminology
from wardbook.plans.common import current_answers
from wardbook.plans.forms import LAB, PATHOLOGY, question_meta
from wardbook.sources.tables import Tables


def terminology_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per chosen option of every coded question, and one per lab item, with its code or '-'.

    An option is looked up by its label; a note or count behind '^' is kept apart in ``note``.
    """
    t = Tables(spark, base_dir)
    answers = current_answers(t.observations, "panel_id").join(question_meta(t.form_variables), "obj_id")
    text, kind = F.col("answer_text"), F.col("var_type")
    parts = F.when(kind == "radio", F.array(text)).otherwise(F.split(text, r"\|"))
    chosen = answers.where(kind.isin("radio", "checkbox", "pairs") & (text != "")).select(
        "order_id", "obj_id", "panel_id", "var_type", "options", "statements", F.posexplode(parts).alias("pos", "part"))
    code = F.trim(F.substring_index("part", "^", 1))
    positional = (F.col("panel_id") == PATHOLOGY) & (kind == "radio")
    label = F.when(positional, decode_choice(code, F.col("statements"))).otherwise(lookup(F.col("options"), code))
    chosen = chosen.select("order_id", "obj_id", (F.col("pos") + 1).alias("sequence_no"), label.alias("label"),
                           F.when(F.col("part").contains("^"), F.substr("part", F.instr("part", "^") + 1)).alias("note"))
    terms = t.terminology_map.withColumnRenamed("snomed_code", "term_code")
    tests = t.lab_test_map.select("obj_id", F.nullif(F.trim("loinc_code"), F.lit("")).alias("term_code"))
    items = answers.where(F.col("panel_id") == LAB).select(
        "order_id", "obj_id", F.lit(1).alias("sequence_no"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("note"))
    columns = [*items.columns, "term_code", "code_kind"]
    return (map_terminology(chosen, terms, ["obj_id", "label"], "term_code").withColumn("code_kind", F.lit("answer"))
            .select(*columns).unionByName(map_terminology(items, tests, ["obj_id"], "term_code")
                                          .withColumn("code_kind", F.lit("lab_test")).select(*columns)))
