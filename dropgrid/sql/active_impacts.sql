SELECT * FROM (@disruption_impacts@) WHERE is_active
