select *
from {etl_full_refresh:
    stg_gl_ledger_entries=refreshed_gl_entries
    stg_vendor_ledger_entries=refreshed_vendor_ledger
    stg_customer_ledger_entries=refreshed_customer_ledger
    stg_vendors=refreshed_vendors
    stg_customers=refreshed_customers
    stg_projects=refreshed_projects
    stg_cost_centers=refreshed_cost_centers
}
