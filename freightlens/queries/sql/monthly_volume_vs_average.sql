-- Each month's orders beside the average month.
SELECT order_month, total_orders, avg(total_orders) OVER () AS avg_monthly_orders
FROM {mart_exec_kpis}
