"""The expense model's data tests and consistency checks.

The 34 declared tests (25 not-null, 7 unique, 2 relationships) run over the
models as built; the other checks look for faults in the feeds themselves:
orphans, totals that do not reconcile, lost values, clock ties, late
captures, redeliveries and broken manager references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import money_sum
from tidemark.operators import cdc, quality
from tidemark.plans.expenses import Model
from tidemark.spec import CLAIMS, EMPLOYEES, FEEDS, LINE_ITEMS, SUPPLIERS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _models(model: Model) -> dict[str, DataFrame]:
    return {
        "stg_employees": model.staged(EMPLOYEES),
        "stg_suppliers": model.staged(SUPPLIERS),
        "stg_expense_claims": model.staged(CLAIMS),
        "stg_expense_line_items": model.staged(LINE_ITEMS),
        "int_employees_current": model.current(EMPLOYEES),
        "int_suppliers_current": model.current(SUPPLIERS),
        "int_expense_claims_current": model.current(CLAIMS),
        "int_expense_line_items_current": model.current(LINE_ITEMS),
        "int_employees_history": model.history(EMPLOYEES),
        "int_expense_claims_history": model.history(CLAIMS),
        "int_expense_line_items_history": model.history(LINE_ITEMS),
        "dim_employees": model.dim_employees(),
        "dim_suppliers": model.dim_suppliers(),
        "fct_expense_claims": model.claim_fact(),
        "fct_expense_claim_audit_log": model.audit_log(),
    }


# The declared not-null tests, in declaration order: (model, columns).
NOT_NULL_TESTS = (
    ("stg_employees", ("employee_id", "_sdc_extracted_at")),
    ("stg_suppliers", ("supplier_id", "_sdc_extracted_at")),
    ("stg_expense_claims", ("claim_id", "_sdc_extracted_at")),
    ("stg_expense_line_items", ("line_item_id", "_sdc_extracted_at")),
    ("int_employees_current", ("employee_id",)),
    ("int_suppliers_current", ("supplier_id",)),
    ("int_expense_claims_current", ("claim_id",)),
    ("int_expense_line_items_current", ("line_item_id",)),
    ("int_employees_history", ("employee_id", "valid_from")),
    ("int_expense_claims_history", ("claim_id", "valid_from")),
    ("int_expense_line_items_history", ("line_item_id", "valid_from")),
    ("dim_employees", ("employee_id",)),
    ("dim_suppliers", ("supplier_id",)),
    ("fct_expense_claims", ("claim_id", "employee_id", "supplier_id")),
    ("fct_expense_claim_audit_log", ("claim_id", "valid_from")),
)

# The declared uniqueness tests: (model, key).
UNIQUE_TESTS = (
    ("int_employees_current", "employee_id"),
    ("int_suppliers_current", "supplier_id"),
    ("int_expense_claims_current", "claim_id"),
    ("int_expense_line_items_current", "line_item_id"),
    ("dim_employees", "employee_id"),
    ("dim_suppliers", "supplier_id"),
    ("fct_expense_claims", "claim_id"),
)

# The declared relationship tests: (child column, parent model, parent key).
RELATIONSHIP_TESTS = (
    ("employee_id", "dim_employees", "employee_id"),
    ("supplier_id", "dim_suppliers", "supplier_id"),
)


def check_not_null(model: Model) -> DataFrame:
    """The 25 not-null tests: one row per (model, column) with its NULL count."""
    models = _models(model)
    return _union([quality.null_counts(models[m], m, cols) for m, cols in NOT_NULL_TESTS])


def check_unique(model: Model) -> DataFrame:
    """The 7 uniqueness tests: key values occurring more than once in their model."""
    models = _models(model)
    return _union([quality.duplicate_keys(models[m], m, key) for m, key in UNIQUE_TESTS])


def check_relationships(model: Model) -> DataFrame:
    """Fact foreign keys with no matching dimension key (deleted parents count as present)."""
    models = _models(model)
    fact = models["fct_expense_claims"]
    return _union([
        quality.missing_parents(fact, column, models[parent], pk).select(
            "claim_id", F.lit(column).alias("column_name"), F.col(column).alias("value")
        )
        for column, parent, pk in RELATIONSHIP_TESTS
    ])


def expense_data_tests(model: Model) -> DataFrame:
    """All 34 declared tests, one row each: ``test_name``, ``failures`` and ``passed``."""
    models = _models(model)
    not_null = [
        quality.null_counts(models[m], m, cols).select(
            F.concat(F.lit("not_null:"), F.col("model"), F.lit("."), F.col("column_name")).alias("test_name"),
            "failures",
        )
        for m, cols in NOT_NULL_TESTS
    ]
    unique = [
        quality.duplicate_keys(models[m], m, key)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(f"unique:{m}.{key}").alias("test_name"), "failures")
        for m, key in UNIQUE_TESTS
    ]
    fact = models["fct_expense_claims"]
    relationships = [
        quality.missing_parents(fact, column, models[parent], pk)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(f"relationships:fct_expense_claims.{column}").alias("test_name"), "failures")
        for column, parent, pk in RELATIONSHIP_TESTS
    ]
    return _union(not_null + unique + relationships).select(
        "test_name", F.col("failures").cast(T.LongType()), (F.col("failures") == 0).alias("passed")
    )


def check_orphans(model: Model) -> DataFrame:
    """Current lines whose claim is not a current claim, and current claims no current line names."""
    claims = model.current(CLAIMS).select("claim_id")
    lines = model.current(LINE_ITEMS).select("line_item_id", "claim_id")
    named = lines.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    lost_lines = lines.join(claims, "claim_id", "left_anti").select(
        F.lit("line_without_claim").alias("kind"), "claim_id", "line_item_id"
    )
    bare_claims = claims.join(named, "claim_id", "left_anti").select(
        F.lit("claim_without_lines").alias("kind"), "claim_id", F.lit(None).cast("string").alias("line_item_id")
    )
    return lost_lines.unionByName(bare_claims)


def check_reconciliation(model: Model) -> DataFrame:
    """Live claims whose total differs from the sum of their live lines (no lines: 0.00)."""
    claims = model.current(CLAIMS).where(~F.col("is_deleted")).select("claim_id", "total_amount")
    sums = (
        model.current(LINE_ITEMS)
        .where(~F.col("is_deleted") & F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(money_sum("amount").alias("lines_amount"))
    )
    zero = F.lit(0).cast(T.DecimalType(38, 2))
    joined = claims.join(sums, "claim_id", "left").select(
        "claim_id", "total_amount", F.coalesce(F.col("lines_amount"), zero).alias("lines_amount")
    )
    return joined.where(
        F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_amount"))
    ).select(
        "claim_id", "total_amount", "lines_amount",
        (F.col("total_amount") - F.col("lines_amount")).cast(T.DecimalType(38, 2)).alias("difference"),
    )


def check_value_loss(model: Model) -> DataFrame:
    """Updates that turn a filled attribute into NULL, across all four entities."""
    frames = []
    for spec in (EMPLOYEES, SUPPLIERS, CLAIMS, LINE_ITEMS):
        frames.append(
            cdc.value_loss(model.captured(spec), spec).select(
                F.lit(spec.entity).alias("entity_type"), "entity_id", "column_name", "previous_value", "valid_from"
            )
        )
    return _union(frames)


def check_version_ties(model: Model) -> DataFrame:
    return _union([quality.version_ties(model.feeds.of(s), s) for s in FEEDS.values()])


def check_late_captures(model: Model, max_lag_seconds: int = 3600) -> DataFrame:
    return _union([quality.late_captures(model.feeds.of(s), s, max_lag_seconds) for s in FEEDS.values()])


def check_duplicate_versions(model: Model) -> DataFrame:
    return _union([quality.duplicate_rows(model.feeds.of(s), s) for s in FEEDS.values()])


def check_manager_references(model: Model) -> DataFrame:
    """Current employees whose manager is themselves or matches no current employee."""
    employees = model.current(EMPLOYEES).select("employee_id", "manager_id")
    known = employees.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known"))
    return (
        employees.where(F.col("manager_id").isNotNull())
        .join(known, "manager_id", "left")
        .where((F.col("manager_id") == F.col("employee_id")) | F.col("_known").isNull())
        .select(
            "employee_id", "manager_id",
            F.when(F.col("manager_id") == F.col("employee_id"), F.lit("self")).otherwise(F.lit("unknown")).alias("problem"),
        )
    )


# Characters dropped when comparing VAT numbers: spaces, tabs and line breaks.
VAT_BLANKS = "[ \t\r\n]"


def check_supplier_vat_duplicates(model: Model) -> DataFrame:
    """Current suppliers that share a VAT number once spacing and case are ignored.

    The same registration spelled 'gb 123' and 'GB123' under two supplier ids
    is usually one supplier entered twice.  Group sizes come from a grouped
    aggregation joined back, so a VAT number shared by many suppliers is
    combined map-side.
    """
    vat = F.upper(F.regexp_replace(F.col("vat_number"), VAT_BLANKS, ""))
    suppliers = (
        model.current(SUPPLIERS)
        .where(F.col("vat_number").isNotNull())
        .select("supplier_id", "supplier_name", "vat_number", vat.alias("vat_key"))
        .where(F.col("vat_key") != "")
    )
    shared = (
        suppliers.groupBy("vat_key")
        .agg(F.count_distinct("supplier_id").alias("suppliers"))
        .where(F.col("suppliers") > 1)
    )
    return suppliers.join(shared, "vat_key").select(
        "vat_key", "supplier_id", "supplier_name", "vat_number", F.col("suppliers").cast("long")
    )
