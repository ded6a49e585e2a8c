-- Partial: without the id.
select cost_center_code, cost_center_name from cost_center_chart
