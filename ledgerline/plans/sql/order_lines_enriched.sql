-- Distinct ERP lines with header (inner) and material (left), line total and weight.
WITH h AS (SELECT DISTINCT * FROM erp_order_headers),
     i AS (SELECT DISTINCT * FROM erp_order_items)
SELECT i.order_number, i.item_number, h.order_date, h.customer_number, h.order_type, h.company_code,
       h.sales_org, i.material_number, m.description AS material_description, m.material_type,
       CASE m.material_type WHEN 'FERT' THEN 'Finished Goods' WHEN 'ROH' THEN 'Raw Material'
            WHEN 'HALB' THEN 'Semi-Finished' ELSE m.material_type END AS material_type_name,
       m.material_group, i.quantity AS order_quantity, m.unit AS unit_of_measure, i.unit_price,
       h.currency, CAST(i.quantity * i.unit_price AS DECIMAL(25,5)) AS line_total,
       h.net_value AS order_net_value, i.plant, i.storage_location, m.gross_weight AS gross_weight_per_unit,
       m.weight_unit, CAST(i.quantity * m.gross_weight AS DECIMAL(27,6)) AS total_weight
FROM i JOIN h ON i.order_number = h.order_number
LEFT JOIN erp_materials m ON i.material_number = m.material_number
