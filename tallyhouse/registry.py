"""Registry of jobs whose only required input is a directory of tables, keyed by job name.

Each job takes a SparkSession and a ``data_dir`` and returns a DataFrame. Jobs that write a
table also take the ``root`` of the target lake.
"""

from __future__ import annotations

from tallyhouse.audits import keys, profile, quality, reconciliation, references
from tallyhouse.jobs import (
    charges,
    erasure,
    gold,
    history,
    new_products,
    refresh,
    silver,
)
from tallyhouse.learning import churn, demand, late_shipments, recommendations, segments
from tallyhouse.matching import contacts, persons
from tallyhouse.reports import (
    bridge,
    categories,
    customers,
    dashboard,
    estimates,
    products,
    shipping,
    trends,
)

JOB_GROUPS = {
    "silver tables": (
        silver.silver_customer,
        silver.silver_address,
        silver.silver_customer_address,
        silver.silver_product,
        silver.silver_product_category,
        silver.silver_product_model,
        silver.silver_order_header,
        silver.silver_order_detail,
        silver.silver_event_log,
        silver.snake_case_columns,
    ),
    "gold tables": (
        gold.dim_customer,
        gold.dim_product,
        gold.dim_date,
        gold.dim_seller,
        gold.fact_sales,
        gold.fact_orders,
        gold.customer_sales_summary,
        gold.product_sales_summary,
        gold.monthly_sales_summary,
        gold.sales_report_extract,
        charges.fact_line_charges,
        history.dim_customer_history,
    ),
    "audits": (
        keys.validate_keys,
        keys.duplicate_key_conflicts,
        keys.approx_hot_keys,
        references.discover_references,
        quality.quality_report,
        quality.row_count_audit,
        quality.date_parse_audit,
        quality.quarantine_order_lines,
        profile.column_profile,
        reconciliation.order_total_reconciliation,
        reconciliation.unknown_dimension_members,
        reconciliation.monthly_restatements,
    ),
    "reports": (
        dashboard.sales_overview_kpis,
        dashboard.customer_distribution,
        dashboard.sales_by_category,
        dashboard.sales_slice,
        dashboard.sales_cube,
        dashboard.category_gender_affinity,
        dashboard.sales_by_geography,
        dashboard.sales_by_seller,
        trends.daily_sales_calendar,
        trends.category_monthly_growth,
        bridge.price_volume_bridge,
        products.top_products_by_category,
        products.product_catalog_overview,
        products.product_margin,
        products.product_abc_classes,
        products.product_pair_affinity,
        history.sales_at_historic_price,
        customers.customer_address_book,
        customers.customer_rfm_scores,
        customers.customer_cohort_retention,
        shipping.shipping_performance,
        shipping.open_order_backlog,
        shipping.order_status_flow,
        categories.category_paths,
        categories.category_tree_sales,
        estimates.approx_unique_customers,
        estimates.approx_active_customers,
        estimates.approx_order_value_quantiles,
    ),
    "matching and models": (
        contacts.customer_duplicate_groups,
        persons.customer_fuzzy_match,
        segments.customer_segments,
        churn.customer_churn_model,
        late_shipments.late_shipment_model,
        demand.category_demand_forecast,
        recommendations.product_recommendations,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
