select * from attributed_gl_entries where pnl_structure_id is not null
