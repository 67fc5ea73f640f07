"""Base features from account postings.

Postings can be heavily skewed by customer. Both operators therefore aggregate to one row per customer and
day or month before applying window functions, which bounds each window partition by the date range.
"""

from pyspark.sql import DataFrame

from scorewatch.functions.columns import is_finite, aliased_columns, over
from scorewatch.functions.times import utc_day
from scorewatch.operators.ordering import CUMULATIVE_FRAME

# The first day of each averaging period.
BALANCE_PERIODS = {
    "avg_casa_this_m": "trunc(as_of_date, 'month')",
    "avg_bal_amt_6mtd_fcy_casa": "add_months(trunc(as_of_date, 'month'), -5)",
    "avg_bal_amt_ytd_fcy_casa": "trunc(as_of_date, 'year')",
}


def monthly_turnover(postings: DataFrame) -> DataFrame:
    """Compute month-to-date and quarter-to-date credits and debits as of the end of each month with a posting."""
    valid_postings = postings.selectExpr(
        "posting_id",
        "customer_id",
        f"trunc({utc_day('posted_at')}, 'month') AS month_start",
        "translate(trim(direction), 'CDR', 'cdr') AS side",
        "amount",
    ).filter(
        f"customer_id IS NOT NULL AND side IN ('cr', 'dr') AND {is_finite('amount')}"
    )
    mtd_aggs = {
        f"{side}_amt_mtd_fcy_casa": f"sum(if(side = '{side}', amount, 0D))"
        for side in ("cr", "dr")
    }
    monthly_totals = (
        valid_postings.distinct()
        .groupBy("customer_id", "month_start")
        .agg(*aliased_columns(postings="count(*)", **mtd_aggs))
    )
    qtd_window = over(
        ["customer_id", "trunc(month_start, 'quarter')"],
        "month_start",
        CUMULATIVE_FRAME,
    )
    return monthly_totals.selectExpr(
        "*",
        *(f"sum({c}) {qtd_window} AS {c.replace('_mtd_', '_qtd_')}" for c in mtd_aggs),
    )


def mean_closing_balances(postings: DataFrame) -> DataFrame:
    """Compute each customer's mean daily closing balance over three periods ending on the overall last posting day.

    Each closing balance is weighted by the number of days it applies, so days without postings are counted
    without generating rows for them.
    """
    last_day = (
        postings.selectExpr(f"unix_date({utc_day('max(posted_at)')})").first()[0] or 0
    )
    closing_balances = (
        postings.filter(f"customer_id IS NOT NULL AND {is_finite('balance_after')}")
        .groupBy("customer_id", *aliased_columns(day=utc_day("posted_at")))
        .agg(
            *aliased_columns(
                balance="max_by(balance_after, struct(posted_at, posting_id))"
            )
        )
    )
    balance_intervals = closing_balances.selectExpr(
        "*",
        f"date_from_unix_date({last_day}) AS as_of_date",
        f"coalesce(lead(day) {over(['customer_id'], 'day')}, date_from_unix_date({last_day + 1})) AS until",
    )
    day_counts = {
        name: f"greatest(datediff(until, greatest(day, {start})), 0)"
        for name, start in BALANCE_PERIODS.items()
    }
    weighted_means = {
        name: f"sum(balance * {count}) / sum({count})"
        for name, count in day_counts.items()
    }
    return balance_intervals.groupBy("customer_id", "as_of_date").agg(
        *aliased_columns(**weighted_means)
    )
