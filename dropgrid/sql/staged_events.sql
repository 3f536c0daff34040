SELECT DISTINCT * FROM (@stage_disruptions@)
