select
    as_text(sachkonto) as gl_account_no, as_text(kontoname) as gl_account_name,
    as_text(level_00) as pnl_level_00, as_text(level_0) as pnl_level_0,
    as_text(level_1) as pnl_level_1, as_text(level_2) as pnl_level_2,
    as_text(level_3) as pnl_level_3, 'EXCEL' as source_system
from pnl_layout
