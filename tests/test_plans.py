"""Plan shape: top-k stays an ordered limit, no cartesian products, no Python in the money paths,
and scans read only the columns a report needs."""

import pytest

from cadenza.plans import customers, quality, sales
from cadenza.plans.common import lines_with_invoice


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [sales.top_tracks_job, sales.top_customers_job, sales.top_genres_job, customers.country_summary_job],
)
def test_top_k_is_take_ordered(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        sales.genre_revenue_by_country_job,
        sales.top_artists_per_country_job,
        customers.segment_summary_job,
        quality.referential_integrity_report_job,
        quality.duplicate_rows_report_job,
    ],
)
def test_no_cartesian_products_or_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = sales.revenue_by_country(spark.read.parquet(f"{sf001}/invoices.parquet"))
    plan = plan_of(df)
    assert "ReadSchema: struct<InvoiceId:bigint,BillingCountry:string,Total:decimal(18,2)>" in plan


def test_no_repartition_by_business_key(spark, sf001):
    # Shuffles stay the planner's own, which adaptive execution may split when a key is hot.
    for job in (sales.genre_revenue_by_country_job, sales.top_artists_per_country_job, customers.segment_summary_job):
        assert "REPARTITION_BY_COL" not in plan_of(job(spark, sf001))


def test_lines_are_shuffled_for_copies_and_for_the_invoice_join_only(spark, sf001):
    lines, invoices = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("invoice_lines", "invoices"))
    plan = plan_of(lines_with_invoice(lines, invoices, "BillingCountry"))
    assert plan.count("Exchange hashpartitioning") <= 4
    assert "SortAggregate" not in plan_of(sales.revenue_by_country(invoices))


def test_late_invoices_match_one_pass_in_id_order(spark, sf001):
    from cadenza.plans import countries

    invoices = spark.read.parquet(f"{sf001}/invoices.parquet")
    latest, expected = None, []
    for number, date in sorted(map(tuple, invoices.select("InvoiceId", "InvoiceDate").distinct().collect())):
        if latest and (latest - date).total_seconds() > 86400:
            expected.append((number, date, int((latest - date).total_seconds())))
        latest = max(latest or date, date)
    assert sorted(map(tuple, countries.late_invoices(invoices).collect())) == expected
    assert countries.late_invoices(invoices.limit(0)).count() == 0
