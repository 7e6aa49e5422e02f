"""Entity resolution: link ids that refer to the same person or department."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    expr,
    isnull,
    length,
    levenshtein,
    lit,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from varve.functions.values import ascii_lower, normalize_text
from varve.hr import DEPARTMENT, EMPLOYEE
from varve.operators.budgets import aggregate_payroll
from varve.operators.components import connected_components
from varve.operators.skew import lookup_join, salted_join
from varve.operators.state import (
    LIVE_CONDITION,
    current_rows,
    key_not_null_condition,
    get_state_as_of,
    get_version_transitions,
)
from varve.sources.scratch import materialize

# An email or phone number shared by more ids than this is treated as a placeholder and not used for matching.
MAX_IDS_PER_VALUE = 20

NATURAL_KEY = ["first_name", "last_name", "hire_date"]


def find_rekeyed_ids(history: DataFrame) -> DataFrame:
    """Match deleted ids to new ids added on the same day with the same name and hire date."""
    compare_columns = [name for name in EMPLOYEE.attributes if name not in NATURAL_KEY]
    events = materialize(
        get_version_transitions(_find_rekey_candidates(history), EMPLOYEE, "ds")
        .filter("IF(live, previous_ds IS NULL, was_live)")
        .dropna(subset=NATURAL_KEY)
        .select(
            "ds",
            *NATURAL_KEY,
            "live",
            struct("employee_id", *compare_columns).alias("record"),
        )
    )
    join_keys = ["ds", *NATURAL_KEY]
    deletes = events.filter("NOT live").select(*join_keys, col("record").alias("old"))
    inserts = events.filter("live").select(*join_keys, col("record").alias("new"))
    diff_count_sql = " + ".join(
        f"IF(old.{name} <=> new.{name}, 0, 1)" for name in compare_columns
    )
    return salted_join(deletes, inserts, join_keys).selectExpr(
        "ds",
        "old.employee_id AS old_employee_id",
        "new.employee_id AS new_employee_id",
        f"{diff_count_sql} AS n_differences",
    )


def find_near_duplicate_employees(employees: DataFrame) -> DataFrame:
    """Return pairs of employees with the same hire date and full names within edit distance 1.

    Fuzzy matching runs on distinct names rather than employees. Only matching names are expanded to id pairs.
    """
    full_name = ascii_lower(concat("first_name", lit(" "), "last_name"))
    employee_names = materialize(
        employees.select("employee_id", "hire_date", full_name.alias("name")).dropna()
    )
    name_counts = employee_names.groupBy("hire_date", "name").count()
    exact_matches = name_counts.filter("count > 1").select(
        "hire_date", "name", col("name").alias("other")
    )
    matches = materialize(
        exact_matches.unionByName(_find_single_edit_pairs(name_counts.drop("count")))
    )

    left = materialize(salted_join(employee_names, matches, ["hire_date", "name"]))
    right = employee_names.toDF("other_id", "hire_date", "other")
    return (
        salted_join(left, right, ["hire_date", "other"])
        .filter("name != other OR employee_id < other_id")
        .selectExpr(
            "least(employee_id, other_id) AS employee_id_a",
            "greatest(employee_id, other_id) AS employee_id_b",
            "hire_date",
            "IF(name = other, 0, 1) AS distance",
        )
    )


def resolve_person_ids(history: DataFrame) -> DataFrame:
    """Assign each employee id a ``person_id``: the smallest of the ids linked to it by contact data."""
    rows = history.filter(key_not_null_condition(EMPLOYEE)).withColumnRenamed(
        "employee_id", "node"
    )
    channels = posexplode(array(ascii_lower(col("email")), "phone_number")).alias(
        "channel", "contact"
    )
    contacts = rows.select("node", channels).filter("contact != ''").distinct()
    edges = _build_edges(contacts, ["channel", "contact"], MAX_IDS_PER_VALUE)
    components = connected_components(edges)
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("n_ids")
    )
    return (
        rows.select("node")
        .distinct()
        .join(lookup_join(components, component_stats, ["component"]), "node", "left")
        .selectExpr(
            "node AS employee_id",
            "coalesce(person_id, node) AS person_id",
            "coalesce(n_ids, 1) AS n_ids",
        )
    )


def build_department_lineage(history: DataFrame) -> DataFrame:
    """Map every department name in the history to its lineage and that lineage's current name."""
    id_name_pairs = materialize(
        history.selectExpr("department_id AS node", "name").dropna().distinct()
    )
    components = connected_components(_build_edges(id_name_pairs, ["name"]))

    def with_component(df: DataFrame) -> DataFrame:
        labelled = df.join(components, "node", "left")
        return labelled.withColumn("component", coalesce("component", "node"))

    # All ids that share a name are in the same lineage, so any of them can be used to look it up.
    names = with_component(
        id_name_pairs.groupBy("name").agg(F.min("node").alias("node"))
    )
    live_versions = get_state_as_of(history, DEPARTMENT).select(
        col("department_id").alias("node"),
        struct("ds", "row_id", "name").alias("version"),
    )
    ids = with_component(
        id_name_pairs.select("node").distinct().join(live_versions, "node", "left")
    )
    lineages = (
        ids.unionByName(names, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("node").alias("lineage_id"),
            count_if(isnull("name")).alias("n_ids"),
            count("name").alias("n_names"),
            F.max("version")["name"].alias("current_name"),
        )
    )
    return lookup_join(names.drop("node"), lineages, ["component"]).drop("component")


def suggest_name_repairs(employees: DataFrame, history: DataFrame) -> DataFrame:
    """Suggest a replacement for each employee department name that matches no current department.

    ``verdict`` is *respelled* if a current name differs only in case or whitespace, or otherwise
    *renamed* if a current department previously had such a name. It is *ambiguous* if several names
    match and *unknown* if none do. In those two cases ``current_name`` is null.

    Args:
        employees: the current employee rows.
        history: the full department history.
    """
    departments = (
        current_rows(history, DEPARTMENT)
        .filter("name IS NOT NULL")
        .select("department_id", "name")
    )
    departments = materialize(departments.distinct())
    # Comparing the min and max candidates is enough to tell whether the match is unique.
    current_names = (
        departments.dropna()
        .groupBy("department_id")
        .agg(F.min("name").alias("least"), F.max("name").alias("greatest"))
    )
    former_names = lookup_join(
        history.select("department_id", "name").dropna().distinct(),
        current_names,
        ["department_id"],
    )
    candidates = former_names.selectExpr(
        "name", "least", "greatest", "true AS is_former"
    ).unionByName(
        departments.selectExpr(
            "name", "name AS least", "name AS greatest", "false AS is_former"
        )
    )
    name_lookup = candidates.groupBy(normalize_text(col("name")).alias("spelling")).agg(
        every("is_former").alias("is_former"),
        expr("coalesce(min(least) FILTER (WHERE NOT is_former), min(least)) AS least"),
        expr(
            "coalesce(max(greatest) FILTER (WHERE NOT is_former), max(greatest)) AS greatest"
        ),
    )

    payroll = aggregate_payroll(employees).filter("name IS NOT NULL")
    unmatched = payroll.join(departments.select("name").distinct(), "name", "left_anti")
    verdict = expr("""
        CASE WHEN least IS NULL THEN 'unknown'
             WHEN least != greatest THEN 'ambiguous'
             WHEN is_former THEN 'renamed'
             ELSE 'respelled' END""")
    normalized = unmatched.withColumn("spelling", normalize_text(col("name")))
    return lookup_join(normalized, name_lookup, ["spelling"], "left").select(
        "name",
        verdict.alias("verdict"),
        expr("IF(least = greatest, least, NULL) AS current_name"),
        "headcount",
        col("total_salary").cast("double"),
    )


def _find_rekey_candidates(history: DataFrame) -> DataFrame:
    """Return all rows of the few ids whose natural key has both a live row and a tombstone on the same day."""
    rows = history.dropna(subset=NATURAL_KEY).select(
        "employee_id",
        xxhash64("ds", *NATURAL_KEY).alias("occasion"),
        expr(LIVE_CONDITION).alias("live"),
    )
    mixed_groups = (
        rows.groupBy("occasion")
        .agg(expr("min(live) != max(live) AS mixed"))
        .filter("mixed")
    )
    candidate_ids = (
        lookup_join(rows, mixed_groups, ["occasion"], "left_semi")
        .select("employee_id")
        .dropna()
        .distinct()
    )
    return lookup_join(
        history, materialize(candidate_ids), ["employee_id"], "left_semi"
    )


def _build_edges(
    node_values: DataFrame,
    value_columns: Sequence[str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Link each ``node`` to the smallest node with the same value, giving n - 1 edges instead of all pairs."""
    hubs = node_values.groupBy(*value_columns).agg(
        F.min("node").alias("b"), count("*").alias("n_holders")
    )
    hubs = hubs.filter("n_holders > 1")
    if max_group_size is not None:
        hubs = hubs.filter(col("n_holders") <= max_group_size)
    return lookup_join(node_values, hubs, value_columns).select(
        col("node").alias("a"), "b"
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return the distinct pairs of names with the same hire date and an edit distance of exactly 1.

    Each name is expanded into its single-character deletion variants. Two names differ by a substitution
    if and only if their variants match at the same position, and by an insertion if one is a variant of
    the other. Only names with a common variant are compared, however many employees share a hire date.
    """
    # Position 0 deletes nothing and represents the original name.
    position = explode(sequence(lit(0), length("name")))
    variant_hash = expr(
        "xxhash64(hire_date, left(name, cut - 1) || substr(name, cut + 1))"
    )
    all_variants = names.withColumn("cut", position).withColumn("rest", variant_hash)
    # Nearly all variants are unique. Counting by hash identifies them without shuffling the names.
    shared_hashes = materialize(
        all_variants.groupBy("rest").count().filter("count > 1").select("rest")
    )
    variants = materialize(all_variants.join(shared_hashes, "rest", "left_semi"))
    other_variants = variants.withColumnsRenamed({"name": "other", "cut": "other_cut"})
    return (
        salted_join(variants, other_variants, ["rest", "hire_date"])
        .filter("IF(cut = 0, other_cut > 0, cut = other_cut AND name < other)")
        .filter(levenshtein("name", "other", 1) == 1)
        .select("hire_date", "name", "other")
        .distinct()
    )
