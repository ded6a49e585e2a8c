select date '2024-01-01' as first_day
