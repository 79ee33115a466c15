-- Chart of accounts, items and control accounts in DuckDB SQL.

-- view: account_classifications
-- uses: stg_accounts
with classified as (
    select a.*,
           coalesce(a.classification,
               case when a.account_type in ('Bank', 'Other Current Asset', 'Fixed Asset', 'Other Asset',
                                            'Accounts Receivable') then 'Asset'
                    when a.account_type in ('Accounts Payable', 'Credit Card', 'Long Term Liability',
                                            'Other Current Liability') then 'Liability'
                    when a.account_type = 'Equity' then 'Equity'
                    when a.account_type in ('Income', 'Other Income') then 'Revenue'
                    when a.account_type in ('Expense', 'Other Expense', 'Cost of Goods Sold') then 'Expense'
               end) as account_class
    from stg_accounts a
)
select c.source_relation, c.account_id, c.account_number, c.name as account_name, c.fully_qualified_name,
       c.account_type, c.account_sub_type, c.account_class,
       case when c.account_class in ('Asset', 'Liability', 'Equity') then 'balance_sheet'
            else 'income_statement' end as financial_statement_helper,
       case when c.account_class in ('Asset', 'Expense') then 'debit' else 'credit' end as transaction_type,
       cast(case when c.account_class = 'Asset' then 1
                 when c.account_class in ('Liability', 'Equity') then -1 end as integer) as multiplier,
       c.balance,
       cast(c.balance * case when c.account_class = 'Asset' then 1
                             when c.account_class in ('Liability', 'Equity') then -1 end as decimal(19,4))
           as adjusted_balance,
       c.sub_account as is_sub_account, c.active as is_active, c.currency_id,
       case when coalesce(c.sub_account, false) then p.account_number else c.account_number end
           as parent_account_number,
       case when coalesce(c.sub_account, false) then p.fully_qualified_name else c.fully_qualified_name end
           as parent_account_name
from classified c
left join stg_accounts p
  on p.source_relation = c.source_relation and p.account_id = c.parent_account_id

-- view: item_parent_accounts
-- uses: stg_catalog_items
select i.source_relation, i.item_id, i.type as item_type, i.parent_item_id, i.income_account_id,
       i.expense_account_id, i.asset_account_id, p.income_account_id as parent_income_account_id,
       p.expense_account_id as parent_expense_account_id
from stg_catalog_items i
left join stg_catalog_items p
  on p.source_relation = i.source_relation and p.item_id = i.parent_item_id

-- view: control_accounts
-- uses: stg_accounts
with candidates as (
    select 'AR' as role, source_relation, currency_id, account_id from stg_accounts
    where account_type = 'Accounts Receivable' and active is true and sub_account is false
    union all
    select 'AP', source_relation, currency_id, account_id from stg_accounts
    where account_type = 'Accounts Payable' and active is true and sub_account is false
    union all
    select 'UF', source_relation, cast(null as varchar), account_id from stg_accounts
    where account_sub_type = 'UndepositedFunds' and active is true and sub_account is false
)
select role, source_relation, currency_id,
       arg_min(account_id, cast(account_id as hugeint)) as account_id,
       cast(count(*) as bigint) as candidate_count
from candidates
group by role, source_relation, currency_id
