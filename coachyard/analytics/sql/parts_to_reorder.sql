WITH part_suppliers AS (
    SELECT part_supplier_id, supplier_id, lead_time FROM operational_rows
    WHERE table_name = 'PartSuppliers'
    QUALIFY row_number() OVER (PARTITION BY part_supplier_id ORDER BY row_id) = 1
), suppliers AS (
    SELECT supplier_id, name, active FROM operational_rows
    WHERE table_name = 'Suppliers'
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY row_id) = 1
)
SELECT p.row_id, p.part_id, p.part_name, p.quantity, p.reorder_level, ps.lead_time,
       s.name AS supplier_name, s.active AS supplier_active,
       CAST(coalesce(sum(u.quantity), 0) AS BIGINT) AS quantity_used, max(u.usage_date) AS last_used
FROM operational_rows p
LEFT JOIN part_suppliers ps ON ps.part_supplier_id = p.part_supplier_id
LEFT JOIN suppliers s ON s.supplier_id = ps.supplier_id
LEFT JOIN operational_rows u ON u.table_name = 'PartsUsed' AND u.part_id = p.part_id
WHERE p.table_name = 'PartInventory' AND p.quantity <= p.reorder_level
GROUP BY ALL
