"""Building blocks for the plain-SQL statements of what the analyses return.

The statements read the raw tables by name (``fct_order``, ``dim_store``,
...) and serve as an independent check of the DataFrame plans in tests.
"""

from tillyield.operators.facts import SALES_LINES_SQL


def ratio(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0)"


def base_select(by: str = "") -> str:
    """Base measures of the sales CTE grouped by a comma-separated list."""
    lead = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return f"""SELECT {lead}
  CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount,
  CAST(sum(promo_discount) AS DECIMAL(38,2)) AS promo_discount,
  CAST(sum(member_discount) AS DECIMAL(38,2)) AS member_discount,
  CAST(sum(total_discount) AS DECIMAL(38,2)) AS total_discount,
  CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
  CAST(sum(quantity) AS DECIMAL(38,3)) AS units,
  CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(count(DISTINCT CASE WHEN is_member THEN order_id END) AS BIGINT) AS member_order_count,
  CAST(count(DISTINCT CAST(order_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR)) AS BIGINT) AS order_sku_count
FROM sales{group}"""


KPI_RATES_SQL = ", ".join(
    [
        f"{ratio('promo_discount', 'list_amount')} AS promo_rate",
        f"{ratio('member_discount', 'list_amount')} AS member_rate",
        f"{ratio('total_discount', 'list_amount')} AS discount_rate",
        f"{ratio('net_revenue', 'list_amount')} AS realization_rate",
        f"{ratio('net_revenue', 'order_count')} AS avg_order_value",
        f"{ratio('units', 'order_count')} AS units_per_order",
        f"{ratio('order_sku_count', 'order_count')} AS skus_per_order",
        f"{ratio('member_order_count', 'order_count')} AS member_penetration",
    ]
)

KPI_BASE_SQL = (
    "list_amount, promo_discount, member_discount, total_discount, net_revenue, units, "
    "order_count, member_order_count, order_sku_count"
)


def kpi_statement(by: str = "", where: str = "", extra: str = "") -> str:
    """All thirteen measures of the sales lines per group."""
    filtered = f", sliced AS (SELECT * FROM sales WHERE {where})" if where else ""
    source = "sliced" if where else "sales"
    body = base_select(by).replace("FROM sales", f"FROM {source}")
    lead = f"{by}, " if by else ""
    return (
        f"WITH {SALES_LINES_SQL}{filtered}, g AS ({body})\n"
        f"SELECT {lead}{extra}{KPI_BASE_SQL}, {KPI_RATES_SQL} FROM g"
    )
