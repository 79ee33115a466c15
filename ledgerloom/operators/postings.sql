-- Posting rules in DuckDB SQL: two legs per posting row, written as a union
-- of the debit and the credit side.

-- view: invoice_postings
-- uses: stg_invoices, stg_invoice_lines, item_parent_accounts, control_accounts
with lines as (
    select l.*, h.transaction_date, h.currency_id, h.exchange_rate, h.customer_id, h.class_id as h_class_id,
           h.department_id, h.created_at, h.updated_at,
           i.income_account_id as it_income, i.parent_income_account_id as it_parent_income,
           ar.account_id as ar_account_id
    from stg_invoice_lines l
    join stg_invoices h on h.source_relation = l.source_relation and h.invoice_id = l.invoice_id
    left join item_parent_accounts i
      on i.source_relation = l.source_relation and i.item_id = coalesce(l.sales_item_item_id, l.item_id)
    left join control_accounts ar
      on ar.role = 'AR' and ar.source_relation = l.source_relation and ar.currency_id = h.currency_id
),
kinds as (
    select *,
           case when detail_type is not null then detail_type
                when coalesce(account_id, sales_item_account_id, it_parent_income, it_income) is not null
                    then 'sale'
                when discount_account_id is not null then 'discount'
           end as kind,
           coalesce(account_id, sales_item_account_id, it_income, discount_account_id) as line_account
    from lines
),
posted as (
    select *, kind in ('DiscountLineDetail', 'discount') as is_discount
    from kinds
    where kind is not null and kind <> 'SubTotalLineDetail'
),
sides as (
    select *, 'debit' as side, case when is_discount then line_account else ar_account_id end as acct from posted
    union all
    select *, 'credit', case when is_discount then ar_account_id else line_account end from posted
)
select invoice_id as transaction_id, source_relation, cast("index" as bigint) as "index", transaction_date,
       customer_id, cast(null as varchar) as vendor_id, amount,
       cast(amount * coalesce(exchange_rate, 1) as decimal(26,8)) as converted_amount,
       acct as account_id, coalesce(sales_item_class_id, discount_class_id, h_class_id) as class_id,
       department_id, side as transaction_type,
       case when is_discount then 'invoice discount' else 'invoice' end as transaction_source,
       created_at, updated_at
from sides

-- view: payment_postings
-- uses: stg_payments, control_accounts
with p as (
    select p.*, ar.account_id as ar_account_id
    from stg_payments p
    left join control_accounts ar
      on ar.role = 'AR' and ar.source_relation = p.source_relation and ar.currency_id = p.currency_id
),
sides as (
    select *, 'debit' as side, deposit_to_account_id as acct from p
    union all
    select *, 'credit', coalesce(receivable_account_id, ar_account_id) from p
)
select payment_id as transaction_id, source_relation, cast(0 as bigint) as "index", transaction_date,
       customer_id, cast(null as varchar) as vendor_id, total_amount as amount,
       cast(total_amount * coalesce(exchange_rate, 1) as decimal(26,8)) as converted_amount,
       acct as account_id, cast(null as varchar) as class_id, cast(null as varchar) as department_id,
       side as transaction_type, 'payment' as transaction_source, created_at, updated_at
from sides

-- view: bill_postings
-- uses: stg_bills, stg_bill_lines, item_parent_accounts
with lines as (
    select l.*, h.transaction_date, h.exchange_rate, h.vendor_id, h.payable_account_id, h.department_id,
           h.created_at, h.updated_at,
           coalesce(l.account_expense_account_id, i.asset_account_id, i.expense_account_id,
                    i.parent_expense_account_id, i.parent_income_account_id, i.income_account_id) as expense_acct
    from stg_bill_lines l
    join stg_bills h on h.source_relation = l.source_relation and h.bill_id = l.bill_id
    left join item_parent_accounts i
      on i.source_relation = l.source_relation and i.item_id = l.item_expense_item_id
),
sides as (
    select *, 'debit' as side, expense_acct as acct from lines
    union all
    select *, 'credit', payable_account_id from lines
)
select bill_id as transaction_id, source_relation, cast("index" as bigint) as "index", transaction_date,
       coalesce(account_expense_customer_id, item_expense_customer_id) as customer_id, vendor_id, amount,
       cast(amount * coalesce(exchange_rate, 1) as decimal(26,8)) as converted_amount,
       acct as account_id, coalesce(item_expense_class_id, account_expense_class_id) as class_id,
       department_id, side as transaction_type, 'bill' as transaction_source, created_at, updated_at
from sides

-- view: bill_payment_postings
-- uses: stg_bill_payments, control_accounts
with p as (
    select p.*, ap.account_id as ap_account_id
    from stg_bill_payments p
    left join control_accounts ap
      on ap.role = 'AP' and ap.source_relation = p.source_relation and ap.currency_id = p.currency_id
),
sides as (
    select *, 'debit' as side, ap_account_id as acct from p
    union all
    select *, 'credit', coalesce(credit_card_account_id, check_bank_account_id) from p
)
select bill_payment_id as transaction_id, source_relation, cast(0 as bigint) as "index", transaction_date,
       cast(null as varchar) as customer_id, vendor_id, total_amount as amount,
       cast(total_amount * coalesce(exchange_rate, 1) as decimal(26,8)) as converted_amount,
       acct as account_id, cast(null as varchar) as class_id, department_id,
       side as transaction_type, 'bill payment' as transaction_source, created_at, updated_at
from sides

-- view: all_postings
-- uses: invoice_postings, payment_postings, bill_postings, bill_payment_postings
select * from invoice_postings
union all select * from payment_postings
union all select * from bill_postings
union all select * from bill_payment_postings
