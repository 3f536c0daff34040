WITH b AS (
  SELECT o.pickup_warehouse_id AS warehouse_id, d.band_weight
  FROM (SELECT DISTINCT * FROM delivery_orders) o
  JOIN (@demand_bands@) d USING (order_id, created_at)
)
SELECT warehouse_id, band_weight, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY warehouse_id) AS share
FROM b GROUP BY warehouse_id, band_weight
