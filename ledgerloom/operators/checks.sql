-- Reconciliation and data-quality checks in DuckDB SQL.

-- view: unbalanced_documents
-- uses: all_postings
with sums as (
    select source_relation, transaction_source, transaction_id,
           cast(coalesce(sum(case when transaction_type = 'debit' then amount end), 0) as decimal(19,4))
               as debit_total,
           cast(coalesce(sum(case when transaction_type = 'credit' then amount end), 0) as decimal(19,4))
               as credit_total
    from all_postings
    group by all
)
select *, cast(debit_total - credit_total as decimal(19,4)) as gap
from sums
where abs(debit_total - credit_total) >= 0.01

-- view: accounting_equation_check
-- uses: balance_sheet
with sums as (
    select source_relation, calendar_date,
           cast(sum(case when account_class = 'Asset' then amount else 0 end) as decimal(19,4)) as assets,
           cast(sum(case when account_class in ('Liability', 'Equity') then amount else 0 end) as decimal(19,4))
               as liabilities_equity
    from balance_sheet
    group by all
)
select *, cast(assets - liabilities_equity as decimal(19,4)) as gap
from sums
where abs(assets - liabilities_equity) >= 0.01

-- view: ledger_reconciliation
-- uses: all_postings, general_ledger, account_classifications
with expected as (
    select p.source_relation, p.transaction_source, p.transaction_id, p.account_id,
           cast(sum(case when p.transaction_type = a.transaction_type then p.amount else -p.amount end)
                as decimal(19,4)) as expected
    from all_postings p
    left join account_classifications a on a.source_relation = p.source_relation and a.account_id = p.account_id
    group by all
),
actual as (
    select source_relation, transaction_source, transaction_id, account_id,
           cast(sum(adjusted_amount) as decimal(19,4)) as actual, true as present
    from general_ledger
    group by all
),
j as (
    select coalesce(e.source_relation, a.source_relation) as source_relation,
           coalesce(e.transaction_source, a.transaction_source) as transaction_source,
           coalesce(e.transaction_id, a.transaction_id) as transaction_id,
           coalesce(e.account_id, a.account_id) as account_id,
           e.expected, a.actual,
           cast(coalesce(e.expected, 0) - coalesce(a.actual, 0) as decimal(19,4)) as gap,
           case when e.source_relation is not null and a.present then 'both'
                when e.source_relation is not null then 'postings_only' else 'ledger_only' end as side
    from expected e
    full outer join actual a
      on e.source_relation is not distinct from a.source_relation
     and e.transaction_source is not distinct from a.transaction_source
     and e.transaction_id is not distinct from a.transaction_id
     and e.account_id is not distinct from a.account_id
)
select * from j where side <> 'both' or abs(gap) >= 0.01

-- view: statement_reconciliation
-- uses: ledger_period_balances, retained_earnings, profit_and_loss, balance_sheet, cash_flow_statement
with pairs as (
    select 'balance_sheet' as check_name, coalesce(e.source_relation, a.source_relation) as source_relation,
           coalesce(e.period_first_day, a.period_first_day) as period_first_day, e.expected, a.actual
    from (select source_relation, period_first_day, cast(sum(period_ending_balance) as decimal(19,4)) as expected
          from (select source_relation, period_first_day, period_ending_balance from ledger_period_balances
                where financial_statement_helper = 'balance_sheet'
                union all
                select source_relation, period_first_day, period_ending_balance from retained_earnings)
          group by all) e
    full outer join (select source_relation, calendar_date as period_first_day,
                            cast(sum(amount) as decimal(19,4)) as actual
                     from balance_sheet group by all) a
      on e.source_relation = a.source_relation and e.period_first_day = a.period_first_day
    union all
    select 'profit_and_loss', coalesce(e.source_relation, a.source_relation),
           coalesce(e.period_first_day, a.period_first_day), e.expected, a.actual
    from (select source_relation, period_first_day, cast(sum(period_net_change) as decimal(19,4)) as expected
          from ledger_period_balances where financial_statement_helper = 'income_statement' group by all) e
    full outer join (select source_relation, calendar_date as period_first_day,
                            cast(sum(amount) as decimal(19,4)) as actual
                     from profit_and_loss group by all) a
      on e.source_relation = a.source_relation and e.period_first_day = a.period_first_day
    union all
    select 'cash_flow', coalesce(e.source_relation, a.source_relation),
           coalesce(e.period_first_day, a.period_first_day), e.expected, a.actual
    from (select source_relation, calendar_date as period_first_day, cast(sum(amount) as decimal(19,4)) as expected
          from balance_sheet group by all) e
    full outer join (select source_relation, cash_flow_period as period_first_day,
                            cast(sum(cash_ending_period) as decimal(19,4)) as actual
                     from cash_flow_statement group by all) a
      on e.source_relation = a.source_relation and e.period_first_day = a.period_first_day
)
select check_name, source_relation, period_first_day, expected, actual,
       cast(expected - actual as decimal(19,4)) as gap
from pairs
where expected is null or actual is null or abs(expected - actual) >= 0.01

-- view: line_key_reconciliation
-- uses: expense_lines, sales_lines, expenses_sales_enhanced
with parts as (
    select transaction_source, source_relation, transaction_type, transaction_id, transaction_line_id
    from expense_lines
    union
    select transaction_source, source_relation, transaction_type, transaction_id, transaction_line_id
    from sales_lines
),
whole as (
    select distinct transaction_source, source_relation, transaction_type, transaction_id, transaction_line_id
    from expenses_sales_enhanced
)
(select *, 'parts_only' as side from (select * from parts except select * from whole))
union all
(select *, 'combined_only' from (select * from whole except select * from parts))

-- view: key_checks
-- uses: general_ledger, cash_flow_statement
with nulls as (
    select 'accounts' as checked_table, 'account_id' as checked_column, count(*) filter (where id is null) as n from accounts where not coalesce(_deleted, false)
    union all select 'accounts', 'source_relation', count(*) filter (where source_relation is null) from accounts where not coalesce(_deleted, false)
    union all select 'catalog_items', 'item_id', count(*) filter (where id is null) from catalog_items where not coalesce(_deleted, false)
    union all select 'catalog_items', 'source_relation', count(*) filter (where source_relation is null) from catalog_items where not coalesce(_deleted, false)
    union all select 'customer_list', 'customer_id', count(*) filter (where id is null) from customer_list where not coalesce(_deleted, false)
    union all select 'customer_list', 'source_relation', count(*) filter (where source_relation is null) from customer_list where not coalesce(_deleted, false)
    union all select 'vendor_list', 'vendor_id', count(*) filter (where id is null) from vendor_list where not coalesce(_deleted, false)
    union all select 'vendor_list', 'source_relation', count(*) filter (where source_relation is null) from vendor_list where not coalesce(_deleted, false)
    union all select 'invoices', 'invoice_id', count(*) filter (where id is null) from invoices where not coalesce(_deleted, false)
    union all select 'invoices', 'source_relation', count(*) filter (where source_relation is null) from invoices where not coalesce(_deleted, false)
    union all select 'invoice_lines', 'invoice_id', count(*) filter (where invoice_id is null) from invoice_lines
    union all select 'invoice_lines', 'index', count(*) filter (where "index" is null) from invoice_lines
    union all select 'invoice_lines', 'source_relation', count(*) filter (where source_relation is null) from invoice_lines
    union all select 'payments', 'payment_id', count(*) filter (where id is null) from payments where not coalesce(_deleted, false)
    union all select 'payments', 'source_relation', count(*) filter (where source_relation is null) from payments where not coalesce(_deleted, false)
    union all select 'payment_lines', 'payment_id', count(*) filter (where payment_id is null) from payment_lines
    union all select 'payment_lines', 'index', count(*) filter (where "index" is null) from payment_lines
    union all select 'payment_lines', 'source_relation', count(*) filter (where source_relation is null) from payment_lines
    union all select 'bills', 'bill_id', count(*) filter (where id is null) from bills where not coalesce(_deleted, false)
    union all select 'bills', 'source_relation', count(*) filter (where source_relation is null) from bills where not coalesce(_deleted, false)
    union all select 'bill_lines', 'bill_id', count(*) filter (where bill_id is null) from bill_lines
    union all select 'bill_lines', 'index', count(*) filter (where "index" is null) from bill_lines
    union all select 'bill_lines', 'source_relation', count(*) filter (where source_relation is null) from bill_lines
    union all select 'bill_payments', 'bill_payment_id', count(*) filter (where id is null) from bill_payments where not coalesce(_deleted, false)
    union all select 'bill_payments', 'source_relation', count(*) filter (where source_relation is null) from bill_payments where not coalesce(_deleted, false)
    union all select 'bill_payment_lines', 'bill_payment_id', count(*) filter (where bill_payment_id is null) from bill_payment_lines
    union all select 'bill_payment_lines', 'index', count(*) filter (where "index" is null) from bill_payment_lines
    union all select 'bill_payment_lines', 'source_relation', count(*) filter (where source_relation is null) from bill_payment_lines
    union all select 'general_ledger', 'unique_id', count(*) filter (where unique_id is null) from general_ledger
    union all select 'cash_flow_statement', 'account_unique_id', count(*) filter (where account_unique_id is null) from cash_flow_statement
)
select checked_table, checked_column, cast(null as varchar) as key_value, 'null' as problem,
       cast(n as bigint) as row_count
from nulls where n > 0
union all
select 'general_ledger', 'unique_id', unique_id, 'duplicate', cast(count(*) as bigint)
from general_ledger where unique_id is not null group by unique_id having count(*) > 1
union all
select 'cash_flow_statement', 'account_unique_id', account_unique_id, 'duplicate', cast(count(*) as bigint)
from cash_flow_statement where account_unique_id is not null group by account_unique_id having count(*) > 1

-- view: source_freshness
with m as (
select 'accounts' as source_table, max(_synced) as max_synced from accounts
union all
select 'catalog_items' as source_table, max(_synced) as max_synced from catalog_items
union all
select 'customer_list' as source_table, max(_synced) as max_synced from customer_list
union all
select 'vendor_list' as source_table, max(_synced) as max_synced from vendor_list
union all
select 'invoices' as source_table, max(_synced) as max_synced from invoices
union all
select 'invoice_lines' as source_table, max(_synced) as max_synced from invoice_lines
union all
select 'payments' as source_table, max(_synced) as max_synced from payments
union all
select 'payment_lines' as source_table, max(_synced) as max_synced from payment_lines
union all
select 'bills' as source_table, max(_synced) as max_synced from bills
union all
select 'bill_lines' as source_table, max(_synced) as max_synced from bill_lines
union all
select 'bill_payments' as source_table, max(_synced) as max_synced from bill_payments
union all
select 'bill_payment_lines' as source_table, max(_synced) as max_synced from bill_payment_lines
),
a as (select *, epoch_us(now()) - epoch_us(max_synced) as age_us from m)
select source_table, max_synced,
       cast((age_us - (((age_us % 3600000000) + 3600000000) % 3600000000)) // 3600000000 as bigint) as age_hours,
       case when age_us > 72 * cast(3600000000 as bigint) then 'error'
            when age_us > 48 * cast(3600000000 as bigint) then 'warn' else 'pass' end as status
from a
