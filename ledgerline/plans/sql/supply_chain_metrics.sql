-- Supply-chain metrics by region and order month.
SELECT r_name, CAST(date_trunc('month', CAST(o_orderdate AS DATE)) AS DATE) AS order_month,
       SUM(l_extendedprice * (1 - l_discount)) AS revenue, CAST(COUNT(DISTINCT o_orderkey) AS BIGINT) AS distinct_orders,
       SUM(l_quantity) AS total_quantity, AVG(l_discount) AS avg_discount,
       AVG(CAST(CAST(l_shipdate AS DATE) - CAST(o_orderdate AS DATE) AS DOUBLE)) AS avg_days_to_ship,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
