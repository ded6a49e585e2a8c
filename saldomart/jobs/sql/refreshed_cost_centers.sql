select * from refreshed_cards where table_name = 'stg_cost_centers'
