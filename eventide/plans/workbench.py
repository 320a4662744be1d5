"""Workbench jobs over the employee, department and membership datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import workbench as W
from eventide.operators import workflow as WF
from eventide.plans.common import table
from eventide.session import run_path
from eventide.sources import datasets as D

STAFF = "staff"


def _staff_view(spark: SparkSession, data_dir: str, department: str) -> DataFrame:
    return W.workbench_join_view(
        table(spark, data_dir, "employees"),
        table(spark, data_dir, "memberships"),
        table(spark, data_dir, "departments"),
        department,
    )


def workbench_join_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engineering staff with derived names, saved and registered as a dataset, read back."""
    path = run_path(spark, "datasets", data_dir, "engineering")
    return D.save_dataset(_staff_view(spark, data_dir, "Engineering"), path, "engineering_staff", mode="create")


def dataset_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dataset ``staff``: Engineering staff, then Support staff appended under the same name."""
    path = run_path(spark, "datasets", data_dir, STAFF)
    D.save_dataset(_staff_view(spark, data_dir, "Engineering"), path, STAFF, mode="create")
    return D.append_dataset(_staff_view(spark, data_dir, "Support"), path, STAFF)


# What returned lines of 25 pieces or more were worth, by the supplier's nation.
RETURNS_BY_NATION = W.ViewRequest(
    first="lineitem",
    joins=[(("lineitem", "l_suppkey"), ("supplier", "s_suppkey")), (("supplier", "s_nationkey"), ("nation", "n_nationkey"))],
    conditions=["l_returnflag = 'R'", "l_quantity >= 25"],
    group_by=["n_name"],
    columns=[
        {"fieldNames": ["n_name"], "function": "upper", "newFieldName": "nation"},
        {"fieldNames": ["*"], "function": "count", "newFieldName": "line_count"},
        {"fieldNames": ["s_suppkey"], "function": "count_distinct", "newFieldName": "suppliers"},
        {"fieldNames": ["l_extendedprice"], "function": "sum", "newFieldName": "revenue"},
    ],
)


def workbench_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned order lines by the supplier's nation, as a view request with joins, conditions and grouping."""
    datasets = {name: table(spark, data_dir, name) for name in ("lineitem", "supplier", "nation")}
    return W.requested_view(datasets, RETURNS_BY_NATION)


def dataset_join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with their orders and customers, joined in a chain of column pairs."""
    datasets = {name: table(spark, data_dir, name) for name in ("lineitem", "orders", "customer")}
    pairs = [(("lineitem", "l_orderkey"), ("orders", "o_orderkey")), (("orders", "o_custkey"), ("customer", "c_custkey"))]
    return W.join_chain(datasets, "lineitem", pairs).select(
        "l_orderkey", "l_linenumber", "l_extendedprice", "o_custkey", "o_orderpriority", "c_name", "c_mktsegment"
    )


def json_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department as one JSON object, null fields left out."""
    return W.json_rows(table(spark, data_dir, "departments").select("id", "name", "description"))


def retype_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with the id cast to a whole number, columns renamed and reordered."""
    spec = [
        {"name": "id", "newName": "employee_id", "type": "bigint", "position": 0},
        {"name": "lname", "newName": "last_name", "position": 1},
        {"name": "fname", "newName": "first_name", "position": 2},
    ]
    return W.retype_columns(table(spark, data_dir, "employees"), spec)


def join_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees left-joined to their memberships, keeping employees without a department."""
    e = table(spark, data_dir, "employees").alias("e")
    m = table(spark, data_dir, "memberships").alias("m")
    joined = W.join_typed(e, m, F.col("e.id") == F.col("m.emp_id"), "left")
    return joined.select("e.id", "e.fname", "m.dept_id")


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules without a collection expanded to every known collection (both are fixed registries)."""
    rules = table(spark, data_dir, "alert_rules").filter(F.col("collection_id").isNull()).select("rule_id")
    namespaces = table(spark, data_dir, "namespaces").select("collection_id")
    return W.join_cross(rules, namespaces)


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows, distinct employees and the first employee id per department id."""
    memberships = table(spark, data_dir, "memberships")
    return W.group_aggregate(
        memberships,
        ["dept_id"],
        [("count", "*", "members"), ("count_distinct", "emp_id", "distinct_emps"), ("min", "emp_id", "first_emp")],
    )


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to one hundred employee rows for a quick look."""
    return D.preview(table(spark, data_dir, "employees").select("id", "fname", "lname"))


# Departments with at least two distinct employees, by SQL over the registered datasets.
DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.name AS dept_name, COUNT(DISTINCT e.id) AS distinct_emps
FROM memberships m
JOIN departments d ON m.dept_id = d.id
JOIN employees e ON m.emp_id = e.id
GROUP BY d.name
HAVING COUNT(DISTINCT e.id) >= 2
"""


def _headcount(outputs: dict[str, DataFrame], min_staff: int = 2) -> DataFrame:
    """Distinct staff per department, keeping departments with at least ``min_staff``."""
    staff = outputs["staff"]
    counts = staff.groupBy("dept_name").agg(F.count_distinct("emp_id").alias("staff"))
    return counts.filter(F.col("staff") >= min_staff)


# A saved workflow: a join view, a parameterised transformation and a final view.
HEADCOUNT_WORKFLOW = [
    WF.Step(
        "staff",
        sql="""SELECT e.id AS emp_id, e.fname, e.lname, d.name AS dept_name
               FROM employees e JOIN memberships m ON e.id = m.emp_id JOIN departments d ON m.dept_id = d.id""",
    ),
    WF.Step("headcount", fn=_headcount, params={"min_staff": 2}),
    WF.Step(
        "report",
        sql="""SELECT h.dept_name, h.staff, d.description FROM headcount h
               LEFT JOIN departments d ON d.name = h.dept_name""",
    ),
]


def transform_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the headcount workflow (staff view, headcount step with min_staff = 3, report view)
    and save the report as dataset ``department_headcount``."""
    inputs = {name: table(spark, data_dir, name) for name in ("employees", "memberships", "departments")}
    path = run_path(spark, "datasets", data_dir, "department_headcount")
    return WF.run_and_save(spark, inputs, HEADCOUNT_WORKFLOW, path, "department_headcount", overrides={1: {"min_staff": 3}})


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments with at least two distinct employees, by SQL over the registered datasets."""
    tables = {name: table(spark, data_dir, name) for name in ("employees", "memberships", "departments")}
    return W.sql_view(spark, tables, DEPARTMENT_HEADCOUNT_SQL)


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union, intersection and difference of membership employee ids and employee ids."""
    a = table(spark, data_dir, "memberships").filter(F.col("emp_id").isNotNull()).select("emp_id")
    b = table(spark, data_dir, "employees").select("id")
    return W.set_ops(a, b)


def scalar_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids stripped, names lower- and upper-cased and joined."""
    return W.text_functions(table(spark, data_dir, "employees"), "id", "fname", "lname")


def scalar_math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square root and sine of employee ids read as numbers."""
    return W.math_functions(table(spark, data_dir, "employees"), "id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for checking these jobs.

_STAFF_OF = """
SELECT e.id AS emp_id, upper(e.fname) AS fname_upper, e.fname || ' ' || e.lname AS full_name, d.name AS dept_name
FROM employees e JOIN memberships m ON e.id = m.emp_id JOIN departments d ON m.dept_id = d.id
WHERE d.name = '{department}' AND e.fname <> ''
"""

ENGINEERING_STAFF_SQL = _STAFF_OF.format(department="Engineering")
ENGINEERING_AND_SUPPORT_STAFF_SQL = (
    _STAFF_OF.format(department="Engineering") + "UNION ALL" + _STAFF_OF.format(department="Support")
)

RETURNS_BY_NATION_SQL = """
SELECT upper(n_name) AS nation, count(*) AS line_count, count(DISTINCT s_suppkey) AS suppliers, sum(l_extendedprice) AS revenue
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
WHERE l_returnflag = 'R' AND l_quantity >= 25 GROUP BY n_name
"""

ORDER_LINES_WITH_CUSTOMERS_SQL = """
SELECT l_orderkey, l_linenumber, l_extendedprice, o_custkey, o_orderpriority, c_name, c_mktsegment
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
"""

DEPARTMENTS_AS_JSON_SQL = """
SELECT '{' || concat_ws(',',
           CASE WHEN id IS NOT NULL THEN '"id":' || to_json(id) END,
           CASE WHEN name IS NOT NULL THEN '"name":' || to_json(name) END,
           CASE WHEN description IS NOT NULL THEN '"description":' || to_json(description) END) || '}' AS json
FROM departments
"""

# White space of any kind at either end of a text: the Unicode White_Space characters.
_WHITE_SPACE = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || "
    "chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || "
    "chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"
)

EMPLOYEE_IDS_RETYPED_SQL = f"""
SELECT TRY_CAST(trim(id, {_WHITE_SPACE}) AS BIGINT) AS employee_id, lname AS last_name, fname AS first_name
FROM employees
"""

EMPLOYEES_WITH_DEPARTMENT_SQL = """
SELECT e.id, e.fname, m.dept_id FROM employees e LEFT JOIN memberships m ON e.id = m.emp_id
"""

GLOBAL_RULES_PER_COLLECTION_SQL = """
SELECT r.rule_id, n.collection_id FROM alert_rules r CROSS JOIN namespaces n WHERE r.collection_id IS NULL
"""

MEMBERS_PER_DEPARTMENT_SQL = """
SELECT dept_id, count(*) AS members, count(DISTINCT emp_id) AS distinct_emps, min(emp_id) AS first_emp
FROM memberships GROUP BY dept_id
"""

MEMBERSHIP_SET_OPERATIONS_SQL = """
WITH a AS (SELECT emp_id AS value FROM memberships WHERE emp_id IS NOT NULL), b AS (SELECT id AS value FROM employees)
SELECT 'union' AS op, value FROM (SELECT value FROM a UNION SELECT value FROM b)
UNION ALL SELECT 'intersect', value FROM (SELECT value FROM a INTERSECT SELECT value FROM b)
UNION ALL SELECT 'except', value FROM (SELECT value FROM a EXCEPT SELECT value FROM b)
"""

EMPLOYEE_TEXT_FUNCTIONS_SQL = f"""
SELECT id, trim(id, {_WHITE_SPACE}) AS id_stripped, lower(fname) AS fname_lower, upper(lname) AS lname_upper,
       CASE WHEN fname IS NULL OR lname IS NULL THEN NULL ELSE fname || lname END AS joined
FROM employees
"""

EMPLOYEE_ID_MATH_SQL = f"""
SELECT id, x, CASE WHEN x < 0 THEN 'NaN'::DOUBLE ELSE sqrt(x) END AS root, sin(x) AS sine
FROM (SELECT id, TRY_CAST(trim(id, {_WHITE_SPACE}) AS DOUBLE) AS x FROM employees)
"""

EMPLOYEES_AS_TEXT_SQL = "SELECT id, fname, lname FROM employees"
