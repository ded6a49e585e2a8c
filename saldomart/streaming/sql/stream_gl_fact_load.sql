select * exclude (external_document_no, document_type, description, source_code)
from fact_gl_entries
