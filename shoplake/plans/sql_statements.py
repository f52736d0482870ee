"""Plain-SQL statements of the jobs' results, for checking them on an independent engine.

Each ``<name>.sql`` file beside the job modules states, in plain SQL over the
staging tables, what one job returns. A statement may name other relations
(for example ``fact_orders`` names the dimensions); :func:`statement` inlines
those as common table expressions so every statement runs on the staging
tables alone. ``{AS_OF}`` and the other ``{...}`` tokens are the job
parameters, filled in as SQL literals.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

SQL_DIR = Path(__file__).parent

# Relations each statement reads besides the staging tables.
DEPENDS_ON: dict[str, list[str]] = {
    "dim_customer": [],
    "dim_product": [],
    "dim_merchant": [],
    "dim_staff": [],
    "dim_campaign": [],
    "dim_date": [],
    "fact_orders": ["dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign"],
    "fact_campaign_performance": ["dim_campaign"],
    "orders_with_dimensions": ["fact_orders", "dim_date"],
    "daily_sales": ["fact_orders", "dim_date"],
    "daily_sales_gross": ["fact_orders", "dim_date"],
    "dashboard_summary": ["fact_orders", "dim_date", "fact_campaign_performance"],
    "customer_segments": ["fact_orders"],
    "merchant_performance": ["fact_orders"],
    "campaign_effectiveness": ["fact_orders", "fact_campaign_performance"],
    "order_line_rollup": [],
    "representative_product": [],
    "clean_quantities": [],
    "resolve_arrival_dates": [],
    "classify_deliveries": [],
    "parse_business_keys": [],
    "dedupe_products": [],
    "conform_profiles": [],
    "standardize_staging": [],
    "audit_id_patterns": [],
    "table_row_counts": [],
    "customer_value_frequency": ["orders_with_dimensions"],
    "revenue_month_to_date": ["daily_sales"],
    "revenue_growth": ["daily_sales"],
    "monthly_sales_trend": ["daily_sales"],
    "calendar_rollup": ["orders_with_dimensions"],
    "delivery_kpis": ["orders_with_dimensions"],
    "category_revenue_share": ["orders_with_dimensions"],
    "processing_time_distribution": ["fact_orders"],
    "slice_orders": ["orders_with_dimensions"],
    "fact_load_summary": ["fact_orders"],
    "fact_order_lines": ["dim_product"],
    "campaign_leaderboard": ["campaign_effectiveness"],
    "top_merchants": ["merchant_performance"],
    "executive_kpis": ["orders_with_dimensions"],
    "warehouse_metrics": ["fact_orders"],
    "dimension_load_summary": ["dim_customer", "dim_product", "dim_merchant", "dim_staff", "dim_campaign",
                               "dim_date"],
    "check_business_rules": ["fact_orders"],
    "check_duplicate_keys": [],
    "revenue_pareto": ["customer_value_frequency"],
    "fact_sales_legacy": ["dim_customer", "dim_product", "dim_merchant", "dim_staff"],
    "check_volume_anomalies": ["daily_sales"],
    "check_foreign_keys": ["fact_orders", "dim_date"],
    "order_fanout_report": [],
    "check_nulls": ["fact_orders"],
    "check_min_rows": [],
    "quality_report": ["check_min_rows", "check_nulls", "check_duplicate_keys", "check_foreign_keys",
                       "check_business_rules"],
    "campaign_flow_audit": ["fact_orders", "fact_campaign_performance"],
    "reconcile_layers": ["daily_sales", "fact_campaign_performance"],
    "top_repeated_keys": [],
}


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS_ON.get(name, []):
        _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def _literal(value) -> str:
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"
    if isinstance(value, dt.date):
        return f"DATE '{value:%Y-%m-%d}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def common_table_expressions(names: list[str], as_of: dt.datetime, extra: dict[str, str] | None = None,
                              **params) -> list[tuple[str, str]]:
    """(name, body) pairs defining ``names`` and everything they read, in dependency order.

    ``extra`` adds relations given as SQL text (with their own ``{...}`` tokens) that are
    listed after the library's relations they may read.
    """
    values = {"AS_OF": _literal(as_of)}
    values.update({k.upper(): _literal(v) for k, v in params.items()})
    ordered: list[str] = []
    for name in names:
        _ordered(name, ordered)
    bodies = [(rel, sql_text(rel)) for rel in ordered] + list((extra or {}).items())
    out = []
    for rel, body in bodies:
        for token, lit in values.items():
            body = body.replace("{" + token + "}", lit)
        out.append((rel, "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))))
    return out


def with_clause(parts: list[tuple[str, str]], final: str) -> str:
    ctes = ",\n".join(f"{rel} AS (\n{body}\n)" for rel, body in parts)
    return f"WITH {ctes}\nSELECT * FROM {final}"


def statement(name: str, as_of: dt.datetime, **params) -> str:
    """A self-contained statement for ``name`` over the staging tables."""
    return with_clause(common_table_expressions([name], as_of, **params), name)
