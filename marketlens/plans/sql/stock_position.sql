WITH prod AS (SELECT DISTINCT ON (product_line_id) product_line_id, division FROM product_lines)
SELECT s.snapshot_date, s.site, upper(trim(s.storage_area)) AS area, p.division,
  CAST(coalesce(sum(qty_on_hand) FILTER (WHERE qty_on_hand > 0), 0) AS BIGINT) AS qty,
  coalesce(sum(qty_on_hand * unit_cost) FILTER (WHERE qty_on_hand > 0 AND unit_cost IS NOT NULL), 0) AS value,
  count(DISTINCT CASE WHEN qty_on_hand > 0 THEN s.product_line_id END) AS products,
  count(*) FILTER (WHERE qty_on_hand < 0) AS negative_rows
FROM stock_snapshots s LEFT JOIN prod p USING (product_line_id) GROUP BY 1, 2, 3, 4
