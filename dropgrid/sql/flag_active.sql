SELECT *, (starts_at <= TIMESTAMP '2025-01-01 09:00:00' AND TIMESTAMP '2025-01-01 09:00:00' <= ends_at) AS is_active
FROM (@staged_events@)
