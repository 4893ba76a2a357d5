"""Per-policy claim history and claim reporting delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimsift.functions.names import named, quoted
from claimsift.functions.numbers import finite, percent
from claimsift.operators.cleaning import is_complete
from claimsift.operators.lookup import LookupTable
from claimsift.scratch import checkpoint_with_metrics

HISTORY_DAYS = 365


def with_claim_history(
    df: DataFrame,
    policy_col: str,
    date_col: str,
    affirmative: Column,
    lookback_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Add the policy's recent claim history to each row, dropping rows with a null policy or date.

    ``n_prior`` and ``n_prior_affirmative`` count its claims from 1 to ``lookback_days`` days
    earlier, and ``days_since_last`` is measured from its previous claim, with no lookback limit.
    Same-day claims are excluded from each other's history.

    The windows operate on one row per policy and day, so partition size is bounded by the date
    range, even for a fleet policy with a third of all claims.
    """
    valid_df = df.filter(is_complete([policy_col, date_col]))
    daily_counts = valid_df.groupBy(quoted(policy_col), quoted(date_col)).agg(
        F.count("*").alias("_n"), F.count_if(affirmative).alias("_affirmative")
    )
    policy_window = Window.partitionBy(quoted(policy_col)).orderBy("_day")

    def window_until(days_ago: int) -> WindowSpec:
        return policy_window.rangeBetween(Window.unboundedPreceding, -days_ago)

    def rolling_sum(count_col: str) -> Column:
        # Spark updates a running total incrementally, but would recompute a sliding frame per row.
        prior = F.zeroifnull(F.sum(count_col).over(window_until(1)))
        expired = F.zeroifnull(F.sum(count_col).over(window_until(lookback_days + 1)))
        return prior - expired

    history = daily_counts.withColumn("_day", F.unix_date(named(date_col))).select(
        quoted(policy_col),
        quoted(date_col),
        "_n",
        rolling_sum("_n").alias("n_prior"),
        rolling_sum("_affirmative").alias("n_prior_affirmative"),
        (F.col("_day") - F.max("_day").over(window_until(1))).alias("days_since_last"),
    )
    return (
        LookupTable(history, [policy_col, date_col], weight="_n")
        .attach_to(valid_df)
        .drop("_n")
    )


def build_reporting_triangle(
    df: DataFrame,
    date_col: str,
    received_col: str,
    amount_col: str,
    maturity_months: int = 24,
) -> DataFrame:
    """Aggregate claims by ``incident_month`` and delay in calendar months, ``months_late``.

    Each non-empty cell has its claim count ``n`` and the sum of finite amounts ``total_amount``.
    The chain-ladder method estimates monthly development factors from older incident months, up
    to an age of ``maturity_months``. These give the month's ``n_outstanding``, the claims still
    expected after the last month of receipt, and ``pct_complete``, the cumulative percentage of
    its ultimate claim count (reported plus outstanding) received as of the cell. Claims received
    before their incident date are excluded.
    """
    incident_date = named(date_col)
    received_date = named(received_col).cast("date")
    month = F.trunc(incident_date, "month")
    delay = F.months_between(F.trunc(received_date, "month"), month).cast("int")
    cells, metrics = checkpoint_with_metrics(
        df.filter(incident_date <= received_date)
        .groupBy(month.alias("incident_month"), delay.alias("months_late"))
        .agg(
            F.count("*").alias("n"),
            F.sum(finite(named(amount_col))).alias("total_amount"),
        ),
        last_month=F.max(F.add_months("incident_month", "months_late")).cast("string"),
    )
    age = F.months_between(
        F.lit(metrics["last_month"]).cast("date"), "incident_month"
    ).cast("int")
    cells = cells.withColumn("age", age)

    development_factor = F.try_divide(
        F.sum("n"), F.expr("sum(n) FILTER (WHERE months_late < step)")
    )
    cumulative_factors = (
        cells.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(maturity_months)))
        )
        .filter("step BETWEEN months_late AND age")
        .groupBy("step")
        .agg(development_factor.alias("growth"))
        .dropna()
        .select(F.expr("explode(sequence(0, step - 1)) AS age"), "growth")
        .groupBy("age")
        .agg(F.product("growth").alias("growth"))
    )
    month_window = Window.partitionBy("incident_month")
    n_reported = F.sum("n").over(month_window)
    n_ultimate = n_reported * F.coalesce("growth", F.lit(1.0))
    return cells.join(cumulative_factors, "age", "left").select(
        *cells.drop("age").columns,
        percent(F.sum("n").over(month_window.orderBy("months_late")), n_ultimate).alias(
            "pct_complete"
        ),
        (n_ultimate - n_reported).alias("n_outstanding"),
    )
