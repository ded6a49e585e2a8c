select * from cleaned_gl_entries where posting_date >= (from start_day)
