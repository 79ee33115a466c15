-- Row counts of the seven published reports in DuckDB SQL.

-- view: refresh_all_reports
-- uses: general_ledger, general_ledger_by_period, profit_and_loss, balance_sheet, cash_flow_statement, ap_ar_enhanced, expenses_sales_enhanced
select 'general_ledger' as report, cast(count(*) as bigint) as row_count from general_ledger
union all
select 'general_ledger_by_period' as report, cast(count(*) as bigint) as row_count from general_ledger_by_period
union all
select 'profit_and_loss' as report, cast(count(*) as bigint) as row_count from profit_and_loss
union all
select 'balance_sheet' as report, cast(count(*) as bigint) as row_count from balance_sheet
union all
select 'cash_flow_statement' as report, cast(count(*) as bigint) as row_count from cash_flow_statement
union all
select 'ap_ar_enhanced' as report, cast(count(*) as bigint) as row_count from ap_ar_enhanced
union all
select 'expenses_sales_enhanced' as report, cast(count(*) as bigint) as row_count from expenses_sales_enhanced
