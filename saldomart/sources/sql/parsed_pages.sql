select * exclude (body),
    case when json_type(try_cast(body as json)) = 'OBJECT' then body end as page
from (select distinct * from service_pages)
