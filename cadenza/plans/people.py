"""People: probable duplicate customers, and the employee reporting tree.

The reporting tree is walked with iterative joins. Each round's new rows are
checkpointed into the session's checkpoint folder, so the lineage stays short
and a lost executor recomputes one round, not the whole walk.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import report_money
from cadenza.functions.text import fold_text
from cadenza.operators.components import connected_components
from cadenza.operators.pairs import pairs_within
from cadenza.plans.common import customer_spend, unique_customers
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources.store import read_table, read_tables, stored

# ---------------------------------------------------------------- duplicate_customer_candidates


def duplicate_customer_candidates(customers: DataFrame) -> DataFrame:
    """Pairs of ids a < b with equal normalised email, or equal normalised first name, last name and country.

    Normalisation is Unicode NFC, lower case, surrounding white space removed.
    Only ids sharing a key ever meet, and a key that very many share is paired by
    several tasks; NULL keys never match.
    """
    keyed = stored(
        unique_customers(customers, "Email", "FirstName", "LastName", "Country").select(
            "CustomerId", fold_text("Email").alias("e"), fold_text("FirstName").alias("f"), fold_text("LastName").alias("l"), fold_text("Country").alias("c")
        ),
        "customer-keys",
    )

    def pairs(cols: list[str], flag: str) -> DataFrame:
        side = keyed.select("CustomerId", *cols).dropna(subset=cols)
        found = pairs_within(side, cols, "CustomerId", "customer_id_a", "customer_id_b")
        return found.select("customer_id_a", "customer_id_b", F.lit(True).alias(flag))

    both = pairs(["e"], "by_email").join(pairs(["f", "l", "c"], "by_name"), ["customer_id_a", "customer_id_b"], "full")
    return both.select(
        "customer_id_a",
        "customer_id_b",
        F.when(F.col("by_email") & F.col("by_name"), F.lit("both"))
        .when(F.col("by_email"), F.lit("email"))
        .otherwise(F.lit("name"))
        .alias("match_on"),
    )


DUPLICATE_CUSTOMER_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT CustomerId,
                  trim(lower(nfc_normalize(Email))) AS e, trim(lower(nfc_normalize(FirstName))) AS f,
                  trim(lower(nfc_normalize(LastName))) AS l, trim(lower(nfc_normalize(Country))) AS k
           FROM store_customers),
em AS (SELECT x.CustomerId AS a, y.CustomerId AS b FROM c x JOIN c y ON x.e = y.e AND x.CustomerId < y.CustomerId),
nm AS (SELECT x.CustomerId AS a, y.CustomerId AS b FROM c x JOIN c y
       ON x.f = y.f AND x.l = y.l AND x.k = y.k AND x.CustomerId < y.CustomerId)
SELECT COALESCE(em.a, nm.a) AS customer_id_a, COALESCE(em.b, nm.b) AS customer_id_b,
       CASE WHEN em.a IS NOT NULL AND nm.a IS NOT NULL THEN 'both' WHEN em.a IS NOT NULL THEN 'email' ELSE 'name' END
       AS match_on
FROM em FULL OUTER JOIN nm ON em.a = nm.a AND em.b = nm.b
"""


def duplicate_customer_candidates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_customer_candidates(read_table(spark, base_dir, "store_customers"))


# ---------------------------------------------------------------- resolve_customer_identities


def resolve_customer_identities(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """The person behind each customer account, with the person's number of accounts and exact revenue.

    Accounts match as in `duplicate_customer_candidates`, and matches carry over. Each account is
    linked to the smallest id that shares its key instead of to every other one, so an email that
    very many accounts share gives one link per account.
    """
    named = stored(
        unique_customers(customers, "Email", "FirstName", "LastName", "Country").select(
            "CustomerId", *(fold_text(c).alias(c) for c in ("Email", "FirstName", "LastName", "Country"))
        ),
        "customer-keys",
    )
    keys = named.select("CustomerId", F.explode(F.array(
        F.when(F.col("Email").isNotNull(), F.array("Email")),
        F.when(F.col("FirstName").isNotNull() & F.col("LastName").isNotNull() & F.col("Country").isNotNull(), F.array("FirstName", "LastName", "Country")),
    )).alias("match")).where(F.col("match").isNotNull())
    # Stored, so that the join below has no grouping under it and an email of very many accounts can be split.
    first = stored(keys.groupBy("match").agg(F.min("CustomerId").alias("first"), F.count("match").alias("n")).where("n > 1"), "first-accounts")
    links = keys.join(first, "match").select("CustomerId", "first")
    people = connected_components(links, stored)
    accounts = named.select("CustomerId").distinct().join(people, F.col("CustomerId") == F.col("node"), "left")
    accounts = accounts.select("CustomerId", F.coalesce("component", "CustomerId").alias("person_id"))
    totals = (
        accounts.join(customer_spend(invoices), "CustomerId", "left").groupBy("person_id")
        .agg(F.count("CustomerId").alias("account_count"), F.coalesce(F.sum("spend"), F.lit(0)).alias("revenue"))
    )
    return accounts.join(totals, "person_id").select(
        F.col("CustomerId").alias("customer_id"), "person_id", "account_count", report_money("revenue").alias("person_revenue")
    )


RESOLVE_CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT CustomerId AS id,
                  trim(lower(nfc_normalize(Email))) AS e, trim(lower(nfc_normalize(FirstName))) AS f,
                  trim(lower(nfc_normalize(LastName))) AS l, trim(lower(nfc_normalize(Country))) AS k
           FROM store_customers),
m AS (SELECT x.id AS a, y.id AS b FROM c x JOIN c y ON x.e = y.e
      UNION SELECT x.id, y.id FROM c x JOIN c y ON x.f = y.f AND x.l = y.l AND x.k = y.k),
r(id, other) AS (SELECT id, id FROM c UNION SELECT r.id, m.b FROM r JOIN m ON m.a = r.other),
p AS (SELECT id, MIN(other) AS person_id FROM r GROUP BY id),
s AS (SELECT CustomerId, SUM(Total) AS spend FROM (SELECT DISTINCT * FROM invoices) GROUP BY CustomerId),
t AS (SELECT person_id, COUNT(*) AS n, COALESCE(SUM(spend), 0) AS revenue FROM p LEFT JOIN s ON s.CustomerId = p.id
      GROUP BY person_id)
SELECT p.id AS customer_id, p.person_id, t.n AS account_count, CAST(ROUND(t.revenue, 2) AS DOUBLE) AS person_revenue
FROM p JOIN t ON t.person_id = p.person_id
"""


def resolve_customer_identities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "store_customers", "invoices")
    return resolve_customer_identities(t["store_customers"], t["invoices"])


# ---------------------------------------------------------------- reporting tree


def _cut(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def manager_edges(employees: DataFrame) -> DataFrame:
    """(employee, manager) for every employee whose manager is a known employee other than itself."""
    emp = employees.select("EmployeeId", "ReportsTo").distinct()
    known = emp.select(F.col("EmployeeId").alias("ReportsTo"))
    return (
        emp.join(known, "ReportsTo")
        .filter(F.col("EmployeeId") != F.col("ReportsTo"))
        .select(F.col("EmployeeId").alias("d"), F.col("ReportsTo").alias("a"))
    )


def ancestor_pairs(employees: DataFrame) -> DataFrame:
    """(descendant d, ancestor a) for every manager above d, to any depth, a != d.

    `jump` leads from each employee to the manager 1, 2, 4, ... levels up. Each
    round adds, behind every jump, the ancestors already known for the manager it
    reaches, so a chain of n levels takes about log2(n) rounds. The walk ends when a
    round finds no new pair, which also ends it on chains that run in a circle.
    """
    jump = _cut(manager_edges(employees))
    found = [jump]
    while True:
        known = functools.reduce(DataFrame.unionByName, found)
        onward = jump.select("d", F.col("a").alias("via"))
        further = onward.join(known.select(F.col("d").alias("via"), "a"), "via").select("d", "a")
        new = _cut(further.where("d <> a").distinct().join(known, ["d", "a"], "left_anti"))
        if new.isEmpty():
            return known
        found.append(new)
        jump = _cut(onward.join(jump.select(F.col("d").alias("via"), "a"), "via").select("d", "a"))


def employee_hierarchy_levels(employees: DataFrame) -> DataFrame:
    """Depth in the reporting tree (NULL below a broken or cyclic chain) and people below."""
    emp = employees.select("EmployeeId", "ReportsTo").distinct()
    pairs = ancestor_pairs(employees)
    roots = emp.filter(F.col("ReportsTo").isNull()).select(F.col("EmployeeId").alias("a"), F.lit(True).alias("root"))
    per_desc = (
        pairs.join(roots, "a", "left")
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("ancestors"), F.max(F.coalesce("root", F.lit(False))).alias("rooted"))
    )
    below = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("reports"))
    joined = (
        emp.join(per_desc.withColumnRenamed("d", "EmployeeId"), "EmployeeId", "left")
        .join(below.withColumnRenamed("a", "EmployeeId"), "EmployeeId", "left")
    )
    level = (
        F.when(F.col("ReportsTo").isNull(), F.lit(1))
        .when(F.col("rooted"), F.col("ancestors") + 1)
        .otherwise(F.lit(None))
    )
    return joined.select(
        F.col("EmployeeId").alias("employee_id"),
        F.col("ReportsTo").alias("manager_id"),
        level.cast("int").alias("level"),
        F.coalesce(F.col("reports"), F.lit(0)).cast("bigint").alias("reports"),
    )


_TREE_CTE = """
WITH RECURSIVE e AS (SELECT DISTINCT EmployeeId, ReportsTo FROM employees),
edge AS (SELECT EmployeeId AS d, ReportsTo AS a FROM e
         WHERE ReportsTo IN (SELECT EmployeeId FROM e) AND ReportsTo <> EmployeeId),
anc(d, a) AS (SELECT d, a FROM edge
              UNION SELECT anc.d, edge.a FROM anc JOIN edge ON edge.d = anc.a WHERE edge.a <> anc.d),
lv(id, level) AS (SELECT EmployeeId, 1 FROM e WHERE ReportsTo IS NULL
                  UNION ALL SELECT e.EmployeeId, lv.level + 1 FROM e JOIN lv ON e.ReportsTo = lv.id)
"""

EMPLOYEE_HIERARCHY_LEVELS_SQL = (
    _TREE_CTE
    + """
SELECT e.EmployeeId AS employee_id, e.ReportsTo AS manager_id, CAST(lv.level AS INTEGER) AS level,
       COALESCE(r.n, 0) AS reports
FROM e LEFT JOIN lv ON lv.id = e.EmployeeId
LEFT JOIN (SELECT a, COUNT(DISTINCT d) AS n FROM anc GROUP BY a) r ON r.a = e.EmployeeId
"""
)


def employee_hierarchy_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return employee_hierarchy_levels(read_table(spark, base_dir, "employees"))


def employee_sales_rollup(employees: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Exact revenue of each employee's own customers, and of everyone's below them in the tree."""
    emp = employees.select("EmployeeId").distinct()
    per_rep = (
        customer_spend(invoices)
        .join(unique_customers(customers, "SupportRepId"), "CustomerId")
        .groupBy(F.col("SupportRepId").alias("EmployeeId"))
        .agg(F.sum("spend").alias("direct"))
    )
    direct = emp.join(per_rep, "EmployeeId", "left").select(
        "EmployeeId", F.coalesce(F.col("direct"), F.lit(0)).alias("direct")
    )
    below = (
        ancestor_pairs(employees)
        .join(direct.select(F.col("EmployeeId").alias("d"), "direct"), "d")
        .groupBy(F.col("a").alias("EmployeeId"))
        .agg(F.sum("direct").alias("below"))
    )
    return direct.join(below, "EmployeeId", "left").select(
        F.col("EmployeeId").alias("employee_id"),
        report_money("direct").alias("direct_revenue"),
        report_money(F.col("direct") + F.coalesce(F.col("below"), F.lit(0))).alias("team_revenue"),
    )


EMPLOYEE_SALES_ROLLUP_SQL = (
    _TREE_CTE
    + """
, i AS (SELECT DISTINCT InvoiceId, CustomerId, Total FROM invoices),
c AS (SELECT DISTINCT CustomerId, SupportRepId FROM store_customers),
dr AS (SELECT c.SupportRepId AS id, SUM(i.Total) AS rev FROM i JOIN c ON c.CustomerId = i.CustomerId GROUP BY 1),
d AS (SELECT e.EmployeeId AS id, COALESCE(dr.rev, 0) AS rev FROM e LEFT JOIN dr ON dr.id = e.EmployeeId),
t AS (SELECT anc.a AS id, SUM(d.rev) AS rev FROM anc JOIN d ON d.id = anc.d GROUP BY 1)
SELECT d.id AS employee_id, CAST(ROUND(d.rev, 2) AS DOUBLE) AS direct_revenue,
       CAST(ROUND(d.rev + COALESCE(t.rev, 0), 2) AS DOUBLE) AS team_revenue
FROM d LEFT JOIN t ON t.id = d.id
"""
)


def employee_sales_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_tables(spark, base_dir, "employees", "store_customers", "invoices")
    return employee_sales_rollup(t["employees"], t["store_customers"], t["invoices"])
