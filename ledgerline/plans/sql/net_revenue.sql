-- Net revenue of every line after discount, with its part.
SELECT l_orderkey, l_linenumber, l_partkey, p_name, p_type, l_quantity, l_extendedprice, l_discount,
       l_extendedprice * (1 - COALESCE(l_discount, 0)) AS net_revenue
FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
