-- Monthly balances in DuckDB SQL.

-- view: month_spine
-- uses: ledger_entries
with bounds as (
    select min(period_first_day) as first_month, max(period_first_day) as last_month from ledger_entries
),
months as (
    select cast(m as date) as period_first_day
    from bounds, generate_series(cast(first_month as timestamp), cast(last_month as timestamp),
                                 interval 1 month) as g(m)
),
series as (select distinct source_relation, account_id, class_id from ledger_entries)
select s.source_relation, s.account_id, s.class_id,
       cast(date_trunc('year', m.period_first_day) as date) as date_year, m.period_first_day,
       cast(last_day(m.period_first_day) as date) as period_last_day,
       cast(row_number() over (partition by s.source_relation, s.account_id, s.class_id
                               order by m.period_first_day) as integer) as period_index
from series s, months m

-- view: ledger_period_balances
-- uses: ledger_entries, month_spine, account_classifications
with monthly as (
    select source_relation, account_id, class_id, period_first_day,
           sum(adjusted_amount) as net, sum(adjusted_converted_amount) as net_conv
    from ledger_entries
    group by all
),
filled as (
    select s.source_relation, s.account_id, s.class_id, s.date_year, s.period_first_day, s.period_last_day,
           a.account_number, a.account_name, a.is_sub_account, a.parent_account_number, a.parent_account_name,
           a.account_type, a.account_sub_type, a.account_class, a.financial_statement_helper,
           cast(coalesce(m.net, 0) as decimal(19,4)) as period_net_change,
           cast(coalesce(m.net_conv, 0) as decimal(26,8)) as period_net_converted_change
    from month_spine s
    left join monthly m
      on m.source_relation = s.source_relation and m.account_id = s.account_id
     and m.class_id is not distinct from s.class_id and m.period_first_day = s.period_first_day
    left join account_classifications a on a.source_relation = s.source_relation and a.account_id = s.account_id
),
cum as (
    select *,
           sum(period_net_change) over w as c, sum(period_net_converted_change) over w as c_conv
    from filled
    window w as (partition by source_relation, account_id, class_id order by period_first_day
                 rows between unbounded preceding and current row)
)
select source_relation, account_id, account_number, account_name, is_sub_account, parent_account_number,
       parent_account_name, account_type, account_sub_type, account_class, class_id, financial_statement_helper,
       date_year, period_first_day, period_last_day, period_net_change,
       cast(case when financial_statement_helper = 'balance_sheet' then c - period_net_change else 0 end
            as decimal(19,4)) as period_beginning_balance,
       cast(case when financial_statement_helper = 'balance_sheet' then c else 0 end as decimal(19,4))
           as period_ending_balance,
       period_net_converted_change,
       cast(case when financial_statement_helper = 'balance_sheet' then c_conv - period_net_converted_change
            else 0 end as decimal(26,8)) as period_beginning_converted_balance,
       cast(case when financial_statement_helper = 'balance_sheet' then c_conv else 0 end as decimal(26,8))
           as period_ending_converted_balance,
       cast(case account_class when 'Asset' then 1 when 'Liability' then 2 when 'Equity' then 3
                               when 'Revenue' then 1 when 'Expense' then 2 end as integer) as account_ordinal
from cum

-- view: retained_earnings
-- uses: ledger_period_balances
with per_month as (
    select source_relation, period_first_day,
           cast(sum(case when account_class = 'Revenue' then period_net_change else 0 end)
                - sum(case when account_class = 'Expense' then period_net_change else 0 end)
                as decimal(19,4)) as period_net_change,
           cast(sum(case when account_class = 'Revenue' then period_net_converted_change else 0 end)
                - sum(case when account_class = 'Expense' then period_net_converted_change else 0 end)
                as decimal(26,8)) as period_net_converted_change
    from ledger_period_balances
    group by all
),
ending as (
    select *,
           cast(sum(period_net_change) over (partition by source_relation order by period_first_day
                rows between unbounded preceding and current row) as decimal(19,4)) as period_ending_balance,
           cast(sum(period_net_converted_change) over (partition by source_relation order by period_first_day
                rows between unbounded preceding and current row) as decimal(26,8))
               as period_ending_converted_balance
    from per_month
)
select source_relation, '9999' as account_id, '9999-00' as account_number,
       'Net Income Adjustment' as account_name, false as is_sub_account,
       cast(null as varchar) as parent_account_number, cast(null as varchar) as parent_account_name,
       'Equity' as account_type, 'RetainedEarnings' as account_sub_type, 'Equity' as account_class,
       cast(null as varchar) as class_id, 'balance_sheet' as financial_statement_helper,
       cast(date_trunc('year', period_first_day) as date) as date_year, period_first_day,
       cast(last_day(period_first_day) as date) as period_last_day, period_net_change,
       lag(period_ending_balance) over (partition by source_relation order by period_first_day)
           as period_beginning_balance,
       period_ending_balance, period_net_converted_change,
       lag(period_ending_converted_balance) over (partition by source_relation order by period_first_day)
           as period_beginning_converted_balance,
       period_ending_converted_balance, cast(3 as integer) as account_ordinal
from ending

-- view: general_ledger_by_period
-- uses: ledger_period_balances, retained_earnings
select * from ledger_period_balances
union all
select * from retained_earnings
