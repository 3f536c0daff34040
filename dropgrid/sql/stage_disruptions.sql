SELECT event_id, event_type, severity, starts_at, ends_at, affected_warehouse_id, affected_cells FROM disruptions
UNION ALL
SELECT event_id, event_type, priority, event_start, event_end, warehouse_id, CAST(NULL AS BIGINT[]) FROM legacy_disruptions
