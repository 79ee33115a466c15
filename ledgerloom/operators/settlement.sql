-- Settlements, payables and receivables, and document conversion in DuckDB SQL.

-- view: bill_settlement
-- uses: stg_bills, stg_bill_payments, stg_bill_payment_lines
with lines as (select distinct * from stg_bill_payment_lines),
paid as (
    select l.source_relation, l.bill_id, min(p.transaction_date) as first_paid, max(p.transaction_date) as last_paid,
           sum(l.amount) as paid,
           sum(cast(l.amount * coalesce(p.exchange_rate, 1) as decimal(26,8))) as paid_conv
    from lines l
    join stg_bill_payments p on p.source_relation = l.source_relation and p.bill_payment_id = l.bill_payment_id
    group by 1, 2
)
select b.source_relation, b.bill_id as transaction_id, b.doc_number, b.vendor_id as party_id, b.transaction_date,
       b.due_date, b.currency_id, b.total_amount,
       cast(b.total_amount * coalesce(b.exchange_rate, 1) as decimal(26,8)) as total_converted_amount,
       b.balance as current_balance, p.first_paid as initial_payment_date, p.last_paid as recent_payment_date,
       cast(coalesce(p.paid, 0) as decimal(19,4)) as total_current_payment,
       cast(coalesce(p.paid_conv, 0) as decimal(26,8)) as total_current_converted_payment
from stg_bills b
left join paid p on p.source_relation = b.source_relation and p.bill_id = b.bill_id

-- view: invoice_settlement
-- uses: stg_invoices, stg_payments, stg_payment_lines
with lines as (select distinct * from stg_payment_lines),
paid as (
    select l.source_relation, l.invoice_id, min(p.transaction_date) as first_paid,
           max(p.transaction_date) as last_paid, sum(l.amount) as paid,
           sum(cast(l.amount * coalesce(p.exchange_rate, 1) as decimal(26,8))) as paid_conv
    from lines l
    join stg_payments p on p.source_relation = l.source_relation and p.payment_id = l.payment_id
    group by 1, 2
)
select i.source_relation, i.invoice_id as transaction_id, i.doc_number, i.customer_id as party_id,
       i.transaction_date, i.due_date, i.currency_id, i.total_amount,
       cast(i.total_amount * coalesce(i.exchange_rate, 1) as decimal(26,8)) as total_converted_amount,
       i.balance as current_balance, p.first_paid as initial_payment_date, p.last_paid as recent_payment_date,
       cast(coalesce(p.paid, 0) as decimal(19,4)) as total_current_payment,
       cast(coalesce(p.paid_conv, 0) as decimal(26,8)) as total_current_converted_payment
from stg_invoices i
left join paid p on p.source_relation = i.source_relation and p.invoice_id = i.invoice_id

-- view: ap_ar_enhanced
-- uses: bill_settlement, invoice_settlement, stg_vendor_list, stg_customer_list
with rows_ as (
    select b.source_relation, 'bill' as transaction_type, b.transaction_id, b.doc_number,
           'vendor' as transaction_with, v.display_name as customer_vendor_name,
           v.balance as customer_vendor_balance, v.web_url as customer_vendor_website, b.total_amount,
           b.total_converted_amount, b.current_balance, b.due_date, b.initial_payment_date, b.recent_payment_date,
           b.total_current_payment, b.total_current_converted_payment
    from bill_settlement b
    left join stg_vendor_list v on v.source_relation = b.source_relation and v.vendor_id = b.party_id
    union all
    select i.source_relation, 'invoice', i.transaction_id, i.doc_number, 'customer', c.fully_qualified_name,
           c.balance, c.website, i.total_amount, i.total_converted_amount, i.current_balance, i.due_date,
           i.initial_payment_date, i.recent_payment_date, i.total_current_payment,
           i.total_current_converted_payment
    from invoice_settlement i
    left join stg_customer_list c on c.source_relation = i.source_relation and c.customer_id = i.party_id
)
select source_relation, transaction_type, transaction_id, doc_number, transaction_with, customer_vendor_name,
       customer_vendor_balance, customer_vendor_website, total_amount, total_converted_amount, current_balance,
       due_date,
       coalesce(current_balance <> 0 and due_date < current_date, false) as is_overdue,
       cast(case when coalesce(current_balance <> 0 and due_date < current_date, false)
                 then date_diff('day', due_date, current_date) else 0 end as integer) as days_overdue,
       initial_payment_date, recent_payment_date, total_current_payment, total_current_converted_payment
from rows_

-- view: document_conversion
-- uses: stg_invoices, stg_payments, stg_bills, stg_bill_payments
select 'invoice' as document_type, source_relation, invoice_id as transaction_id, currency_id, exchange_rate,
       total_amount, cast(total_amount * coalesce(exchange_rate, 1) as decimal(26,8)) as total_converted_amount
from stg_invoices
union all
select 'payment', source_relation, payment_id, currency_id, exchange_rate, total_amount,
       cast(total_amount * coalesce(exchange_rate, 1) as decimal(26,8))
from stg_payments
union all
select 'bill', source_relation, bill_id, currency_id, exchange_rate, total_amount,
       cast(total_amount * coalesce(exchange_rate, 1) as decimal(26,8))
from stg_bills
union all
select 'bill_payment', source_relation, bill_payment_id, currency_id, exchange_rate, total_amount,
       cast(total_amount * coalesce(exchange_rate, 1) as decimal(26,8))
from stg_bill_payments

-- view: payables_receivables_aging
-- uses: bill_settlement, invoice_settlement, stg_vendor_list, stg_customer_list
select d.source_relation, d.transaction_with, d.party_id, d.currency_id,
    any_value(coalesce(v.display_name, c.fully_qualified_name)) as party_name,
    count(*) as document_count,
    cast(sum(case when late <= 0 then current_balance else 0 end) as decimal(19, 4)) as not_due,
    cast(sum(case when late between 1 and 30 then current_balance else 0 end) as decimal(19, 4)) as overdue_1_30,
    cast(sum(case when late between 31 and 60 then current_balance else 0 end) as decimal(19, 4)) as overdue_31_60,
    cast(sum(case when late between 61 and 90 then current_balance else 0 end) as decimal(19, 4)) as overdue_61_90,
    cast(sum(case when late > 90 then current_balance else 0 end) as decimal(19, 4)) as overdue_over_90,
    cast(sum(current_balance) as decimal(19, 4)) as total_balance
from (
    select *, coalesce(date_diff('day', due_date, date '2026-12-31'), 0) as late
    from (
        select source_relation, 'vendor' as transaction_with, party_id, currency_id, due_date, current_balance
        from bill_settlement
        union all
        select source_relation, 'customer', party_id, currency_id, due_date, current_balance from invoice_settlement
    )
    where current_balance <> 0
) d
left join stg_vendor_list v
    on d.transaction_with = 'vendor' and v.source_relation = d.source_relation and v.vendor_id = d.party_id
left join stg_customer_list c
    on d.transaction_with = 'customer' and c.source_relation = d.source_relation and c.customer_id = d.party_id
group by all

-- view: estimate_billing
-- uses: invoice_settlement
select e.source_relation, cast(e.id as varchar) as estimate_id, e.doc_number,
    cast(e.customer_id as varchar) as customer_id, e.transaction_date, e.transaction_status as estimate_status,
    cast(e.total_amount as decimal(19, 4)) as estimate_total_amount,
    cast(cast(e.total_amount as decimal(19, 4)) * cast(coalesce(e.exchange_rate, 1) as decimal(18, 8))
        as decimal(26, 8)) as estimate_total_converted_amount,
    coalesce(b.invoices, 0) as invoice_count, b.first_invoice_date,
    cast(coalesce(b.invoiced, 0) as decimal(26, 8)) as invoiced_converted_amount,
    cast(coalesce(b.paid, 0) as decimal(26, 8)) as paid_converted_amount
from other_documents e
left join (
    select l.source_relation, l.estimate_id, count(*) as invoices, min(i.transaction_date) as first_invoice_date,
        sum(i.total_converted_amount) as invoiced, sum(i.total_current_converted_payment) as paid
    from (
        select distinct source_relation, estimate_id, document_id
        from other_document_lines
        where line_type = 'invoice_estimate' and _deleted is not true
    ) l
    join invoice_settlement i
        on i.source_relation = l.source_relation and i.transaction_id = cast(l.document_id as varchar)
    group by all
) b on b.source_relation = e.source_relation and b.estimate_id = e.id
where e.document_type = 'estimate' and e._deleted is not true

-- view: customer_payment_patterns
-- uses: invoice_settlement
with invoices as (
    select source_relation, party_id, due_date, recent_payment_date,
           current_balance = 0 and recent_payment_date is not null as settled,
           date_diff('day', transaction_date, recent_payment_date) as days
    from invoice_settlement
)
select i.source_relation, i.party_id as customer_id, any_value(c.fully_qualified_name) as customer_name,
       count(*) as invoice_count, count(*) filter (where settled) as settled_count,
       count(*) filter (where settled and recent_payment_date > due_date) as late_count,
       median(days) filter (where settled) as median_days_to_pay
from invoices i
left join customer_list c on c.source_relation = i.source_relation and cast(c.id as varchar) = i.party_id
     and not coalesce(c._deleted, false)
group by i.source_relation, i.party_id
