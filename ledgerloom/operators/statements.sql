-- Financial statements in DuckDB SQL.

-- view: profit_and_loss
-- uses: general_ledger_by_period
select source_relation, period_first_day as calendar_date, period_first_day, period_last_day, account_id,
       account_number, account_name, is_sub_account, parent_account_number, parent_account_name, account_type,
       account_sub_type, account_class, class_id, period_net_change as amount,
       period_net_converted_change as converted_amount, account_ordinal
from general_ledger_by_period
where financial_statement_helper = 'income_statement'

-- view: balance_sheet
-- uses: general_ledger_by_period
select source_relation, period_first_day as calendar_date, period_first_day, period_last_day, account_id,
       account_number, account_name, is_sub_account, parent_account_number, parent_account_name, account_type,
       account_sub_type, account_class, class_id, period_ending_balance as amount,
       period_ending_converted_balance as converted_amount, account_ordinal
from general_ledger_by_period
where financial_statement_helper = 'balance_sheet'

-- view: cash_flow_statement
-- uses: balance_sheet
with typed as (
    select *,
           case when account_type = 'Bank' then 'Cash or Cash Equivalents'
                when account_type in ('Accounts Receivable', 'Credit Card', 'Other Current Asset',
                                      'Accounts Payable', 'Other Current Liability')
                     or account_name = 'Net Income Adjustment' then 'Operating'
                when account_type in ('Fixed Asset', 'Other Asset') then 'Investing'
                when account_type = 'Long Term Liability' or account_class = 'Equity' then 'Financing'
           end as cash_flow_type,
           cast(case when account_type = 'Bank' then 1
                     when account_type in ('Accounts Receivable', 'Credit Card', 'Other Current Asset',
                                           'Accounts Payable', 'Other Current Liability')
                          or account_name = 'Net Income Adjustment' then 2
                     when account_type in ('Fixed Asset', 'Other Asset') then 3
                     when account_type = 'Long Term Liability' or account_class = 'Equity' then 4
                end as integer) as cash_flow_ordinal,
           coalesce(lag(amount) over w, 0) as b, coalesce(lag(converted_amount) over w, 0) as b_conv
    from balance_sheet
    window w as (partition by source_relation, account_id, class_id order by calendar_date)
)
select source_relation, calendar_date as cash_flow_period, account_id, account_number, account_name,
       is_sub_account, parent_account_number, parent_account_name, account_type, account_sub_type, account_class,
       class_id,
       md5(concat_ws('-',
           coalesce(cast(account_id as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(source_relation as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(calendar_date as varchar), '_dbt_utils_surrogate_key_null_'),
           coalesce(cast(class_id as varchar), '_dbt_utils_surrogate_key_null_'))) as account_unique_id,
       cash_flow_type, cash_flow_ordinal,
       cast(b as decimal(19,4)) as cash_beginning_period, amount as cash_ending_period,
       cast(amount - b as decimal(19,4)) as cash_net_period,
       cast(b_conv as decimal(26,8)) as cash_converted_beginning_period,
       converted_amount as cash_converted_ending_period,
       cast(converted_amount - b_conv as decimal(26,8)) as cash_converted_net_period
from typed

-- view: balance_sheet_totals
-- uses: general_ledger_by_period
with rows_ as (
    select *, max(period_first_day) over (partition by source_relation, account_id) as latest
    from general_ledger_by_period
    where account_class in ('Asset', 'Liability', 'Equity') and period_first_day <= current_date
)
select case account_class when 'Asset' then 'asset' when 'Liability' then 'liability'
                          when 'Equity' then 'equity' end as balance_sheet_type,
       cast(sum(period_ending_balance) as decimal(19,4)) as balance,
       cast(sum(period_ending_converted_balance) as decimal(26,8)) as converted_balance
from rows_
where period_first_day = latest
group by 1

-- view: income_statement_totals
-- uses: general_ledger_by_period
select source_relation,
       case account_class when 'Revenue' then 'revenue' when 'Expense' then 'expense' end as income_statement_type,
       cast(sum(period_net_change) as decimal(19,4)) as ending_balance,
       cast(sum(period_net_converted_change) as decimal(26,8)) as ending_converted_balance
from general_ledger_by_period
where account_class in ('Revenue', 'Expense')
group by 1, 2
