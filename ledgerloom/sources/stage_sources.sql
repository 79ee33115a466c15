-- Staging summary in DuckDB SQL: rows read and kept per raw table and company.

-- view: stage_sources
select 'accounts' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from accounts group by source_relation
union all
select 'catalog_items' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from catalog_items group by source_relation
union all
select 'customer_list' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from customer_list group by source_relation
union all
select 'vendor_list' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from vendor_list group by source_relation
union all
select 'invoices' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from invoices group by source_relation
union all
select 'invoice_lines' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) as bigint) as rows_staged
from invoice_lines group by source_relation
union all
select 'payments' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from payments group by source_relation
union all
select 'payment_lines' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) as bigint) as rows_staged
from payment_lines group by source_relation
union all
select 'bills' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from bills group by source_relation
union all
select 'bill_lines' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) as bigint) as rows_staged
from bill_lines group by source_relation
union all
select 'bill_payments' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) filter (where not coalesce(_deleted, false)) as bigint) as rows_staged
from bill_payments group by source_relation
union all
select 'bill_payment_lines' as entity, source_relation, cast(count(*) as bigint) as rows_read,
       cast(count(*) as bigint) as rows_staged
from bill_payment_lines group by source_relation
