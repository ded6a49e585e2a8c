select * from refreshed_cards where table_name = 'stg_customers'
