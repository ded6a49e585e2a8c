select distinct run_date, run_date - 14 as window_start from check_extract_runs where run_complete
