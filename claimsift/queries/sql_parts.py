"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

from collections.abc import Sequence

IS_COMPLETE = """(policy_state IS NOT NULL AND incident_type IS NOT NULL
    AND total_claim_amount IS NOT NULL AND fraud_reported IS NOT NULL
    AND injury_claim IS NOT NULL)"""

CLEANED_CLAIMS = f"(SELECT * FROM claims WHERE {IS_COMPLETE})"

IS_AFFIRMATIVE = """coalesce(
    contains(fraud_reported, 'Y') OR contains(lower(fraud_reported), 'yes'), false)"""

AGE_BAND = """CASE WHEN age > 0 AND age <= 25 THEN '<25' WHEN age > 25 AND age <= 35 THEN '25-35'
    WHEN age > 35 AND age <= 45 THEN '35-45' WHEN age > 45 AND age <= 55 THEN '45-55'
    WHEN age > 55 AND age <= 100 THEN '55+' END"""

# Columns assigned to each role in the motor claims schema.
CRITICAL_COLUMNS = (
    "policy_state incident_type total_claim_amount fraud_reported injury_claim".split()
)
CATEGORICAL_COLUMNS = "policy_state insured_sex incident_type incident_town".split()
NUMERIC_COLUMNS = """case_id age tenure_months annual_premium policy_id total_claim_amount injury_claim
    vehicle_claim""".split()

ALL_NUMERIC_COLUMNS = (
    NUMERIC_COLUMNS + "deductible witnesses vehicle_age vehicle_value payee_id".split()
)
ALL_STRING_COLUMNS = (
    CATEGORICAL_COLUMNS
    + "fraud_reported severity police_report car_type adjuster_note".split()
)


def union_per_column(columns: Sequence[str], template: str) -> str:
    """Union one ``template`` query per column; ``{c}`` is its name, ``{i}`` its 1-based index."""
    queries = (
        template.replace("{c}", column).replace("{i}", str(position))
        for position, column in enumerate(columns, 1)
    )
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def unpivot(table: str, columns: Sequence[str], data_type: str) -> str:
    """Build SQL to unpivot into ``column_name`` and ``value``, keeping the original columns."""
    projection = f"""'{{c}}' AS column_name, "{{c}}"::{data_type} AS value"""
    return union_per_column(columns, f"SELECT {projection}, * FROM {table}")


def safe_stddev(value: str) -> str:
    """Build SQL for a sample standard deviation that is NaN, not an error, on non-finite input."""
    return f"""CASE WHEN count({value}) < 2 THEN NULL
        WHEN bool_or(NOT isfinite({value})) THEN 'NaN'::DOUBLE
        ELSE stddev_samp({value}) FILTER (isfinite({value})) END"""


def age_stats(table: str) -> str:
    """Build SQL for the mean, median, min and max age."""
    return f"""SELECT avg(x) AS mean, quantile_cont(x, 0.5) AS median, min(x) AS min, max(x) AS max
        FROM (SELECT age::DOUBLE AS x FROM {table}) WHERE NOT isnan(x)"""


def histogram_bins(unpivoted_table: str, columns: Sequence[str]) -> str:
    """Build SQL for 30 equal-width bins per ``column_name`` from unpivoted finite values."""
    return f"""(
        SELECT column_name, i::INT AS bin, lo + i * ((hi - lo) / 30) AS lower,
            if(i = 29, hi, lo + (i + 1) * ((hi - lo) / 30)) AS upper
        FROM (
            SELECT column_name, unnest(range(30)) AS i,
                coalesce(min(value) - if(min(value) = max(value), 0.5, 0), 0) AS lo,
                coalesce(max(value) + if(min(value) = max(value), 0.5, 0), 1) AS hi
            FROM (SELECT unnest({list(columns)}) AS column_name)
            LEFT JOIN {unpivoted_table} USING (column_name) GROUP BY column_name))"""


def age_histogram(table: str) -> str:
    """Build SQL for a 30-bin age histogram."""
    return f"""
        WITH ages AS (SELECT * FROM {unpivot(table, ["age"], "DOUBLE")} WHERE isfinite(value))
        SELECT bin, lower, upper, count(value) AS n
        FROM {histogram_bins("ages", ["age"])}
        LEFT JOIN ages ON value >= lower AND (value < upper OR bin = 29)
        GROUP BY ALL"""


def age_band_counts(table: str) -> str:
    """Build SQL for the count, percentage and rank of each of the five age bands."""
    return f"""
        SELECT band, n, 100 * n / nullif(sum(n) OVER (), 0) AS pct,
            row_number() OVER (ORDER BY n DESC, place)::INT AS rank
        FROM (
            SELECT place, band, count(found) AS n
            FROM (VALUES (1, '<25'), (2, '25-35'), (3, '35-45'), (4, '45-55'), (5, '55+'))
                AS bands(place, band)
            LEFT JOIN (SELECT {AGE_BAND} AS found FROM {table}) ON found = band
            GROUP BY ALL)"""


def distribution(table: str, column: str) -> str:
    """Build SQL for the count and percentage of each distinct value in a column."""
    return f"""SELECT {column}::VARCHAR AS value, count(*) AS n,
        100 * count(*) / sum(count(*)) OVER () AS pct FROM {table} GROUP BY 1"""


def cleaning_report(table: str, predicate: str) -> str:
    """Build SQL comparing row counts before and after filtering on ``predicate``."""
    return f"""
        SELECT *, rows_before - rows_after AS rows_removed,
            100 * (rows_before - rows_after) / nullif(rows_before, 0) AS pct_removed
        FROM (SELECT count(*) AS rows_before, count(*) FILTER ({predicate}) AS rows_after
              FROM {table})"""


def numeric_profile(table: str, columns: Sequence[str]) -> str:
    """Build SQL for each column's count, mean, stddev, min and max, omitting all-null columns."""
    return f"""
        SELECT column_name, count(*) AS n, avg(value) AS mean, {safe_stddev("value")} AS std,
            min(value) AS min, max(value) AS max
        FROM {unpivot(table, columns, "DOUBLE")} WHERE value IS NOT NULL GROUP BY column_name"""


def top_categories(table: str, columns: Sequence[str]) -> str:
    """Build SQL for the ten most frequent values in each column."""
    return f"""
        SELECT column_name, value, count(*) AS n, row_number() OVER (
            PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)::INT AS rank
        FROM {unpivot(table, columns, "VARCHAR")} GROUP BY column_name, value QUALIFY rank <= 10"""


def description(
    table: str, numeric_columns: Sequence[str], string_columns: Sequence[str]
) -> str:
    """Build SQL for summary statistics, with one row per numeric or string column."""
    return f"""
        SELECT column_name, count(coalesce(text, x::VARCHAR)) AS n, avg(x) AS mean,
            {safe_stddev("x")} AS stddev,
            min(x) FILTER (text IS NULL) AS min_number, max(x) FILTER (text IS NULL) AS max_number,
            min(text) AS min_text, max(text) AS max_text
        FROM (
            SELECT column_name, value AS x, NULL AS text FROM {unpivot(table, numeric_columns, "DOUBLE")}
            UNION ALL
            SELECT column_name, try_cast(trim(value) AS DOUBLE), value
            FROM {unpivot(table, string_columns, "VARCHAR")})
        GROUP BY column_name"""


def report(table: str, roles: dict[str, Sequence[str]]) -> str:
    """Build SQL for all of a table's report metrics, given its role-to-column mapping."""
    predicate = (
        " AND ".join(f"{name} IS NOT NULL" for name in roles.get("critical", ()))
        or "true"
    )
    cleaned = f"(SELECT * FROM {table} WHERE {predicate})"

    def build_section(
        name: str, sql: str, metrics: str, column: str = "NULL", item: str = "NULL"
    ) -> str:
        return union_per_column(
            metrics.split(),
            f"""SELECT '{name}' AS section, {column}::VARCHAR AS column_name,
                {item}::VARCHAR AS item, '{{c}}' AS metric, {{c}}::DOUBLE AS value FROM ({sql})""",
        )

    shape_sql = f"""SELECT count(*) AS n_rows,
        (SELECT count(*) FROM (DESCRIBE SELECT * FROM {table})) AS n_columns FROM {table}"""
    cleaning_metrics = "rows_before rows_after rows_removed pct_removed"
    profile_sql = numeric_profile(cleaned, roles["numeric"])
    top_categories_sql = top_categories(cleaned, roles["categorical"])
    sections = [
        build_section("table_shape", shape_sql, "n_rows n_columns"),
        build_section(
            "cleaning_report", cleaning_report(table, predicate), cleaning_metrics
        ),
        build_section(
            "numeric_profile", profile_sql, "mean std min max", "column_name"
        ),
        build_section(
            "top_categories", top_categories_sql, "n", "column_name", "value"
        ),
    ]
    for age in roles.get("age", ()):
        sections += [
            build_section(
                "age_stats", age_stats(table), "mean median min max", f"'{age}'"
            ),
            build_section(
                "age_histogram",
                age_histogram(table),
                "lower upper n",
                f"'{age}'",
                "bin",
            ),
            build_section(
                "age_band_counts", age_band_counts(table), "n pct", f"'{age}'", "band"
            ),
        ]
    for role, source in (("gender", table), ("fraud", cleaned)):
        for column in roles.get(role, ()):
            counts_sql = distribution(source, column)
            sections.append(
                build_section(
                    f"{role}_distribution", counts_sql, "n pct", repr(column), "value"
                )
            )
    return " UNION ALL ".join(sections)


# Manually derived role-to-column mapping for each table schema.
ROLES = {
    "claims": {
        "age": ["age"],
        "gender": ["insured_sex"],
        "critical": CRITICAL_COLUMNS,
        "numeric": NUMERIC_COLUMNS,
        "scatter": NUMERIC_COLUMNS[:4],
        "categorical": CATEGORICAL_COLUMNS,
        "fraud": ["fraud_reported"],
        "amount": ["total_claim_amount"],
        "group": ["policy_state"],
    },
    "driver_claims": {
        "age": ["age"],
        "gender": ["gender"],
        "critical": "real_estate car_type claim_type past_claims_paid claim_amount".split(),
        "numeric": """driver_id vehicle_age age young_drivers commute_minutes licence_points
            form_version telematics_score""".split(),
        "scatter": "driver_id vehicle_age age young_drivers".split(),
        "categorical": "income real_estate gender years_in_job".split(),
        "fraud": ["fraud_flag"],
        "amount": ["claim_amount"],
        "group": ["real_estate"],
    },
    "medical_charges": {
        "age": ["age"],
        "gender": ["sex"],
        "numeric": "member_id age dependants charges".split(),
        "scatter": "member_id age dependants charges".split(),
        "categorical": ["sex", "district"],
    },
    "lineitem": {
        "numeric": """l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice
            l_discount l_tax""".split(),
        "categorical": ["l_returnflag", "l_linestatus"],
    },
}
