select date '2025-01-01' as first_day
