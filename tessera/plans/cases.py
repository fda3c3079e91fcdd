"""Corruption-case register: loading with key audits, cascading deletes and the
register's questions (who, which party, which years, which scopes).

Tables: ``cases``, ``suspects``, ``case_links`` (person in case), ``affiliations``
(party membership) and ``kinships`` (family ties).  The register's declared keys
are not enforced by Spark, so :func:`case_register_load` audits them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import columns as C
from tessera.operators import quality as Q
from tessera.operators import relational as R
from tessera.session import output_path, run_id
from tessera.sources.tables import load

REGISTER_TABLES = ["cases", "suspects", "case_links", "affiliations", "kinships"]
REGISTER_DATABASE = "case_register"

# Scope tag used by the scope questions.
DEFAULT_SCOPE = "Banco"


def _links(spark: SparkSession, folder: str) -> DataFrame:
    """Person-case links with repeated rows counted once."""
    return load(spark, folder, "case_links").distinct()


def case_register_load(spark: SparkSession, folder: str, database: str = REGISTER_DATABASE) -> DataFrame:
    """Recreate the register database, save the five tables in it and report every breach.

    Breaches: repeated primary keys, null key parts, repeated unique names and
    references to missing rows; one output row per kind and offending value.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database}")
    for name in REGISTER_TABLES:
        load(spark, folder, name).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    t = {name: spark.table(f"{database}.{name}") for name in REGISTER_TABLES}
    checks = [
        Q.audit_duplicate_keys(t["cases"], "cases", ["case_id"]),
        Q.audit_duplicate_keys(t["suspects"], "suspects", ["dni"]),
        Q.audit_duplicate_keys(t["case_links"], "case_links", ["case_id", "dni"]),
        Q.audit_null_keys(t["cases"], "cases", ["case_id"]),
        Q.audit_null_keys(t["suspects"], "suspects", ["dni"]),
        Q.audit_null_keys(t["case_links"], "case_links", ["case_id", "dni"]),
        Q.audit_unique(t["cases"], "cases", "case_name"),
        Q.audit_references(t["case_links"], "case_links", "case_id", t["cases"], "case_id"),
        Q.audit_references(t["case_links"], "case_links", "dni", t["suspects"], "dni"),
        Q.audit_references(t["affiliations"], "affiliations", "dni", t["suspects"], "dni"),
        Q.audit_references(t["kinships"], "kinships", "dni", t["suspects"], "dni"),
        Q.audit_references(t["kinships"], "kinships", "relative_dni", t["suspects"], "dni"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


CASE_REGISTER_LOAD_SQL = """
SELECT 'duplicate_key' AS "check", 'cases' AS table_name, 'case_id' AS column_name, CAST(case_id AS VARCHAR) AS bad_value, count(*) AS n
  FROM cases WHERE case_id IS NOT NULL GROUP BY case_id HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'suspects', 'dni', dni, count(*) FROM suspects WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1
UNION ALL SELECT 'duplicate_key', 'case_links', 'case_id|dni', CAST(case_id AS VARCHAR) || '|' || dni, count(*)
  FROM case_links WHERE case_id IS NOT NULL AND dni IS NOT NULL GROUP BY case_id, dni HAVING count(*) > 1
UNION ALL SELECT 'null_key', 'cases', 'case_id', NULL, count(*) FROM cases WHERE case_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_key', 'suspects', 'dni', NULL, count(*) FROM suspects WHERE dni IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_key', 'case_links', 'case_id', NULL, count(*) FROM case_links WHERE case_id IS NULL HAVING count(*) > 0
UNION ALL SELECT 'null_key', 'case_links', 'dni', NULL, count(*) FROM case_links WHERE dni IS NULL HAVING count(*) > 0
UNION ALL SELECT 'unique_breach', 'cases', 'case_name', case_name, count(*) FROM cases WHERE case_name IS NOT NULL GROUP BY case_name HAVING count(*) > 1
UNION ALL SELECT 'orphan_reference', 'case_links', 'case_id', CAST(case_id AS VARCHAR), count(*) FROM case_links
  WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM cases WHERE case_id IS NOT NULL) GROUP BY case_id
UNION ALL SELECT 'orphan_reference', 'case_links', 'dni', dni, count(*) FROM case_links
  WHERE dni IS NOT NULL AND dni NOT IN (SELECT dni FROM suspects WHERE dni IS NOT NULL) GROUP BY dni
UNION ALL SELECT 'orphan_reference', 'affiliations', 'dni', dni, count(*) FROM affiliations
  WHERE dni IS NOT NULL AND dni NOT IN (SELECT dni FROM suspects WHERE dni IS NOT NULL) GROUP BY dni
UNION ALL SELECT 'orphan_reference', 'kinships', 'dni', dni, count(*) FROM kinships
  WHERE dni IS NOT NULL AND dni NOT IN (SELECT dni FROM suspects WHERE dni IS NOT NULL) GROUP BY dni
UNION ALL SELECT 'orphan_reference', 'kinships', 'relative_dni', relative_dni, count(*) FROM kinships
  WHERE relative_dni IS NOT NULL AND relative_dni NOT IN (SELECT dni FROM suspects WHERE dni IS NOT NULL) GROUP BY relative_dni
"""


def cascade_delete_cases(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Delete the archived cases and, as a cascading delete would, their links.

    Writes the remaining cases and links under ``target`` and returns the
    remaining links (repeats kept; links to unknown cases stay).
    """
    target = target or output_path(spark, "cascade_delete_cases")
    cases = load(spark, folder, "cases")
    links = load(spark, folder, "case_links")
    doomed = cases.where(F.col("verdict") == "Archivado").select("case_id").distinct()
    kept_cases, kept_children = Q.cascade_delete(cases, "case_id", doomed, {"case_links": (links, "case_id")})
    kept_cases.write.mode("overwrite").parquet(f"{target}/cases")
    kept_children["case_links"].write.mode("overwrite").parquet(f"{target}/case_links")
    return spark.read.parquet(f"{target}/case_links").select("case_id", "dni")


CASCADE_DELETE_CASES_SQL = """
SELECT case_id, dni FROM case_links
WHERE case_id NOT IN (SELECT case_id FROM cases WHERE verdict = 'Archivado')
"""


def most_implicated_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """People in the largest number of distinct cases, all ties kept, with their full name."""
    counts = _links(spark, folder).groupBy("dni").agg(F.count(F.lit(1)).alias("n_cases"))
    top = R.argmax_groups(counts, "n_cases")
    people = load(spark, folder, "suspects").select(
        "dni", C.full_name("first_name", "surname1", "surname2").alias("full_name")
    )
    return top.join(people, "dni", "left").select("dni", "full_name", "n_cases")


MOST_IMPLICATED_SUSPECTS_SQL = """
WITH l AS (SELECT DISTINCT case_id, dni FROM case_links),
c AS (SELECT dni, count(*) AS n_cases FROM l GROUP BY dni)
SELECT c.dni, concat_ws(' ', s.first_name, s.surname1, s.surname2) AS full_name, c.n_cases
FROM c LEFT JOIN suspects s ON s.dni = c.dni
WHERE c.n_cases = (SELECT max(n_cases) FROM c)
"""


def repeat_suspects(spark: SparkSession, folder: str, min_cases: int = 2) -> DataFrame:
    """People linked to at least ``min_cases`` distinct cases."""
    counts = R.count_distinct_per_key(_links(spark, folder), "dni", "case_id", "n_cases")
    return counts.where(F.col("n_cases") >= min_cases)


REPEAT_SUSPECTS_SQL = """
SELECT dni, count(DISTINCT case_id) AS n_cases FROM case_links GROUP BY dni HAVING count(DISTINCT case_id) >= 2
"""


def party_diverted_totals(spark: SparkSession, folder: str, dedupe_cases: bool = False) -> DataFrame:
    """Money diverted per party, summed over (member, case) links.

    A case counts once per member of the party linked to it, so two members in one
    case count it twice.  ``dedupe_cases=True`` counts each (party, case) once.
    """
    members = load(spark, folder, "affiliations").select("dni", "party").distinct()
    pairs = _links(spark, folder).join(members, "dni")
    if dedupe_cases:
        pairs = pairs.select("party", "case_id").distinct()
    amounts = load(spark, folder, "cases").select("case_id", "millions_diverted")
    return (
        pairs.join(amounts, "case_id", "left")
        .groupBy("party")
        .agg(F.sum("millions_diverted").alias("total"), F.count(F.lit(1)).alias("n_links"))
    )


PARTY_DIVERTED_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT case_id, dni FROM case_links),
a AS (SELECT DISTINCT dni, party FROM affiliations)
SELECT a.party, sum(c.millions_diverted) AS total, count(*) AS n_links
FROM l JOIN a ON a.dni = l.dni LEFT JOIN cases c ON c.case_id = l.case_id
GROUP BY a.party
"""


def cases_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Cases discovered per year, flagging every year that ties for the most."""
    counts = (
        load(spark, folder, "cases")
        .where(F.col("discovered_on").isNotNull())
        .groupBy(F.year("discovered_on").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_cases"))
    )
    return R.flag_max(counts, "n_cases")


CASES_PER_YEAR_SQL = """
WITH c AS (SELECT CAST(year(discovered_on) AS INTEGER) AS year, count(*) AS n_cases FROM cases
           WHERE discovered_on IS NOT NULL GROUP BY 1)
SELECT year, n_cases, n_cases = (SELECT max(n_cases) FROM c) AS is_top FROM c
"""


def suspects_only_in_scope(spark: SparkSession, folder: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """People linked to cases carrying ``scope`` and to no case without it.

    A link to a case missing from ``cases`` counts as a case without the scope.
    """
    tagged = load(spark, folder, "cases").select(
        "case_id", F.array_contains("scopes", scope).alias("has_scope")
    )
    links = _links(spark, folder).join(tagged, "case_id", "left")
    return R.only_in(links, "dni", "has_scope")


def suspects_only_in_scope_sql(scope: str = DEFAULT_SCOPE) -> str:
    return f"""
WITH l AS (SELECT DISTINCT case_id, dni FROM case_links),
t AS (SELECT l.dni, coalesce(list_contains(c.scopes, '{scope}'), false) AS has_scope
      FROM l LEFT JOIN cases c ON c.case_id = l.case_id)
SELECT dni FROM t GROUP BY dni HAVING bool_and(has_scope)
"""


def cases_without_scope(spark: SparkSession, folder: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Cases whose scope list does not contain ``scope`` (an empty list included)."""
    cases = load(spark, folder, "cases")
    return cases.where(~F.coalesce(F.array_contains("scopes", scope), F.lit(False))).select("case_id", "case_name")


def cases_without_scope_sql(scope: str = DEFAULT_SCOPE) -> str:
    return f"SELECT case_id, case_name FROM cases WHERE NOT coalesce(list_contains(scopes, '{scope}'), false)"


def suspects_with_relatives(spark: SparkSession, folder: str) -> DataFrame:
    """Each implicated person with a recorded relative, the relative's name and the kinship."""
    ties = load(spark, folder, "kinships").select("dni", "kinship", "relative_dni").distinct()
    implicated = _links(spark, folder).select("dni").distinct()
    people = load(spark, folder, "suspects").select(
        "dni", C.full_name("first_name", "surname1", "surname2").alias("name")
    )
    relatives = people.select(F.col("dni").alias("relative_dni"), F.col("name").alias("relative_name"))
    return (
        R.semi_join(ties, implicated, "dni")
        .join(people, "dni", "left")
        .join(relatives, "relative_dni", "left")
        .select("dni", "name", "kinship", "relative_dni", "relative_name")
    )


SUSPECTS_WITH_RELATIVES_SQL = """
WITH k AS (SELECT DISTINCT dni, kinship, relative_dni FROM kinships
           WHERE dni IN (SELECT dni FROM case_links)),
p AS (SELECT dni, concat_ws(' ', first_name, surname1, surname2) AS name FROM suspects)
SELECT k.dni, p.name, k.kinship, k.relative_dni, r.name AS relative_name
FROM k LEFT JOIN p ON p.dni = k.dni LEFT JOIN p r ON r.dni = k.relative_dni
"""


def cases_below_mean_diverted(spark: SparkSession, folder: str) -> DataFrame:
    """Cases whose diverted amount is strictly below the mean over all cases."""
    cases = load(spark, folder, "cases")
    # The mean of decimals would be rounded to four places.
    mean = cases.select(F.avg(F.col("millions_diverted").cast("double"))).scalar()
    return cases.where(F.col("millions_diverted") < mean).select(
        "case_id", "millions_diverted", mean.alias("mean_diverted")
    )


CASES_BELOW_MEAN_DIVERTED_SQL = """
SELECT case_id, millions_diverted, (SELECT avg(millions_diverted) FROM cases)::DOUBLE AS mean_diverted
FROM cases WHERE millions_diverted < (SELECT avg(millions_diverted) FROM cases)
"""


def case_info_view(spark: SparkSession, folder: str, view: str = "case_info") -> DataFrame:
    """Register a view that sums up each case and return all its rows, read by its name.

    Only cases with a discovering newspaper and at least one implicated person are in it.
    """
    people = load(spark, folder, "case_links").groupBy("case_id").agg(F.countDistinct("dni").alias("n_suspects"))
    found = load(spark, folder, "cases").where("discovered_by is not null").join(people, "case_id")
    found.select(
        "case_id", "case_name", "n_suspects", "judge_id", "discovered_by", F.year("discovered_on").alias("year"), "millions_diverted"
    ).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


CASE_INFO_VIEW_SQL = """
SELECT c.case_id, case_name, count(DISTINCT dni) AS n_suspects, judge_id, discovered_by,
  year(discovered_on)::INTEGER AS year, millions_diverted
FROM cases c JOIN case_links l ON l.case_id = c.case_id WHERE discovered_by IS NOT NULL
GROUP BY ALL
"""


def raise_diverted_with_audit(
    spark: SparkSession,
    folder: str,
    increment: int = 3000,
    case_id: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Raise the diverted amount of one case and log the change.

    The case defaults to the smallest ``case_id``.  The updated register is written
    to ``target``/cases and the audit rows (old and new value, time, user) are
    appended to ``target``/audit; the audit rows of this run are returned.
    """
    target = target or output_path(spark, "raise_diverted_with_audit")
    cases = load(spark, folder, "cases")
    if case_id is None:
        case_id = cases.select(F.min("case_id")).first()[0]
    cond = F.col("case_id") == F.lit(case_id)
    updated, audit = Q.update_with_audit(
        cases, cond, "millions_diverted", F.col("millions_diverted") + F.lit(increment), ["case_id", "case_name"]
    )
    tag = run_id()
    audit.withColumn("run_id", F.lit(tag)).write.mode("append").parquet(f"{target}/audit")
    updated.write.mode("overwrite").parquet(f"{target}/cases")
    return (
        spark.read.parquet(f"{target}/audit")
        .where(F.col("run_id") == tag)
        .select("case_id", "case_name", "old_value", "new_value", "changed_at", "changed_by")
    )


def party_roles_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliations whose political role is present and not a single space."""
    return load(spark, folder, "affiliations").where(C.non_blank("political_role")).select(
        "dni", "party", "political_role"
    )


PARTY_ROLES_NON_BLANK_SQL = """
SELECT dni, party, political_role FROM affiliations WHERE political_role IS NOT NULL AND political_role <> ' '
"""


def judges_below_reference_load(spark: SparkSession, folder: str, reference: str | None = None) -> DataFrame:
    """Judges with fewer cases than the reference judge (default: the busiest)."""
    counts = load(spark, folder, "cases").groupBy("judge_id").agg(F.count(F.lit(1)).alias("n_cases"))
    if reference is None:
        ref = counts.orderBy(F.desc("n_cases"), F.asc("judge_id")).select("n_cases").limit(1)
    else:
        ref = counts.where(F.col("judge_id") == reference).select("n_cases")
    return counts.where(F.col("n_cases") < ref.scalar())


JUDGES_BELOW_REFERENCE_LOAD_SQL = """
WITH c AS (SELECT judge_id, count(*) AS n_cases FROM cases GROUP BY judge_id)
SELECT judge_id, n_cases FROM c WHERE n_cases < (SELECT max(n_cases) FROM c)
"""


def cases_discovered_between(spark: SparkSession, folder: str, first: int = 2010, last: int = 2016) -> DataFrame:
    """Cases discovered from year ``first`` to ``last`` inclusive, with the discovering paper."""
    cases = load(spark, folder, "cases")
    return cases.where(C.year_between("discovered_on", first, last)).select("case_id", "discovered_on", "discovered_by")


CASES_DISCOVERED_BETWEEN_SQL = """
SELECT case_id, discovered_on, discovered_by FROM cases WHERE year(discovered_on) BETWEEN 2010 AND 2016
"""


def kinship_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Family ties as stored (both directions count) and the people holding them."""
    k = load(spark, folder, "kinships").where(F.col("relative_dni").isNotNull())
    return k.agg(F.count(F.lit(1)).alias("n_ties"), F.count_distinct("dni").alias("n_people"))


KINSHIP_PAIR_COUNT_SQL = """
SELECT count(*) AS n_ties, count(DISTINCT dni) AS n_people FROM kinships WHERE relative_dni IS NOT NULL
"""


def case_random_impute(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    """Missing verdicts and amounts of cases drawn at random from the known ones' distributions.

    ``verdict_filled`` and ``amount_filled`` tell where a value was missing.
    """
    cases = load(spark, folder, "cases").select(
        "case_id", "verdict", F.col("millions_diverted").cast("double").alias("millions_diverted"),
        F.col("verdict").isNull().alias("verdict_filled"), F.col("millions_diverted").isNull().alias("amount_filled"),
    ).distinct()
    filled = Q.impute_random(cases, "millions_diverted", "case_id", seed)
    filled = Q.impute_random(filled, "verdict", "case_id", seed + 1, categorical=True)
    return filled.withColumn("millions_diverted", F.round("millions_diverted", 4))


LISTED_VERDICTS = ["Culpable", "Absuelto", "Archivado"]


def case_model_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cases with a verdict as inputs of a verdict model, each combination once.

    Verdicts outside the listed ones become 'Otros'; counts of suspects and scopes above two
    count as two; a flag tells whether a newspaper discovered the case.
    """
    suspects = _links(spark, folder).where("dni is not null").groupBy("case_id").agg(F.count_distinct("dni").alias("n"))
    cases = load(spark, folder, "cases").where("verdict is not null").join(suspects, "case_id", "left")
    scopes = F.size(F.array_distinct(F.array_compact(F.coalesce("scopes", F.array().cast("array<string>")))))
    return cases.select(
        F.when(F.col("verdict").isin(LISTED_VERDICTS), F.col("verdict")).otherwise("Otros").alias("verdict"),
        F.col("discovered_by").isNotNull().cast("int").alias("has_newspaper"),
        F.least(F.coalesce("n", F.lit(0)), F.lit(2)).cast("int").alias("n_suspects"),
        F.least(scopes, F.lit(2)).alias("n_scopes"),
        F.year("discovered_on").alias("year"),
        "millions_diverted",
    ).distinct()


CASE_MODEL_TABLE_SQL = """
SELECT DISTINCT CASE WHEN verdict IN ('Culpable', 'Absuelto', 'Archivado') THEN verdict ELSE 'Otros' END AS verdict,
  (discovered_by IS NOT NULL)::INT AS has_newspaper,
  least((SELECT count(DISTINCT dni) FROM case_links l WHERE l.case_id = c.case_id), 2)::INT AS n_suspects,
  least(coalesce(len(list_distinct(scopes)), 0), 2)::INT AS n_scopes,
  year(discovered_on)::INT AS year, millions_diverted
FROM cases c WHERE verdict IS NOT NULL
"""
