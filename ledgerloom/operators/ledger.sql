-- General ledger in DuckDB SQL.

-- view: ledger_entries
-- uses: all_postings, account_classifications
select md5(concat_ws('-',
           coalesce(cast(p.transaction_id as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(p.source_relation as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(p."index" as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(p.account_id as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(p.transaction_type as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(p.transaction_source as varchar), '_dbt_utils_surrogate_key_null_'))) as unique_id,
       p.source_relation, p.transaction_id, p."index" as transaction_index, p.transaction_date, p.customer_id,
       p.vendor_id, p.amount, p.account_id, p.class_id, p.department_id, p.transaction_type,
       p.transaction_source, a.account_number, a.account_name, a.is_sub_account, a.parent_account_number,
       a.parent_account_name, a.account_type, a.account_sub_type, a.account_class, a.financial_statement_helper,
       cast(case when p.transaction_type = a.transaction_type then p.amount else -p.amount end as decimal(19,4))
           as adjusted_amount,
       cast(case when p.transaction_type = a.transaction_type then p.converted_amount
                 else -p.converted_amount end as decimal(26,8)) as adjusted_converted_amount,
       cast(date_trunc('month', p.transaction_date) as date) as period_first_day,
       cast(last_day(p.transaction_date) as date) as period_last_day,
       p.created_at, p.updated_at
from all_postings p
left join account_classifications a on a.source_relation = p.source_relation and a.account_id = p.account_id

-- view: general_ledger
-- uses: ledger_entries
select unique_id, source_relation, transaction_id, transaction_index, transaction_date, customer_id, vendor_id,
       amount, account_id, class_id, department_id, transaction_type, transaction_source, account_number,
       account_name, is_sub_account, parent_account_number, parent_account_name, account_type, account_sub_type,
       account_class, financial_statement_helper, adjusted_amount, adjusted_converted_amount,
       cast(sum(adjusted_amount) over w as decimal(19,4)) as running_balance,
       cast(sum(adjusted_converted_amount) over w as decimal(26,8)) as running_converted_balance,
       period_first_day, period_last_day, created_at, updated_at
from ledger_entries
window w as (partition by source_relation, account_id, class_id
             order by transaction_date, cast(transaction_id as varchar), transaction_index, transaction_source,
                      transaction_type, unique_id
             rows between unbounded preceding and current row)
