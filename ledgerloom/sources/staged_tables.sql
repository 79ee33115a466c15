-- Staged tables in DuckDB SQL: ids as text, money as decimal(19,4), rates as
-- decimal(18,8), soft-deleted headers and reference rows dropped.

-- view: stg_accounts
select cast(id as varchar) as account_id, source_relation, name, fully_qualified_name, account_number,
       account_type, account_sub_type, classification, currency_id,
       cast(parent_account_id as varchar) as parent_account_id, sub_account, active,
       cast(balance as decimal(19,4)) as balance, _synced
from accounts
where not coalesce(_deleted, false)

-- view: stg_catalog_items
select cast(id as varchar) as item_id, source_relation, name, type,
       cast(parent_item_id as varchar) as parent_item_id,
       cast(income_account_id as varchar) as income_account_id,
       cast(expense_account_id as varchar) as expense_account_id,
       cast(asset_account_id as varchar) as asset_account_id
from catalog_items
where not coalesce(_deleted, false)

-- view: stg_customer_list
select cast(id as varchar) as customer_id, source_relation, display_name, fully_qualified_name, website,
       cast(balance as decimal(19,4)) as balance
from customer_list
where not coalesce(_deleted, false)

-- view: stg_vendor_list
select cast(id as varchar) as vendor_id, source_relation, display_name, web_url,
       cast(balance as decimal(19,4)) as balance
from vendor_list
where not coalesce(_deleted, false)

-- view: stg_invoices
select cast(id as varchar) as invoice_id, source_relation, doc_number, transaction_date, due_date, currency_id,
       cast(exchange_rate as decimal(18,8)) as exchange_rate, cast(total_amount as decimal(19,4)) as total_amount,
       cast(balance as decimal(19,4)) as balance, cast(customer_id as varchar) as customer_id,
       cast(class_id as varchar) as class_id, cast(department_id as varchar) as department_id,
       created_at, updated_at
from invoices
where not coalesce(_deleted, false)

-- view: stg_invoice_lines
select cast(invoice_id as varchar) as invoice_id, "index", source_relation, detail_type,
       cast(amount as decimal(19,4)) as amount, description,
       cast(sales_item_item_id as varchar) as sales_item_item_id,
       cast(sales_item_account_id as varchar) as sales_item_account_id,
       cast(sales_item_class_id as varchar) as sales_item_class_id,
       cast(sales_item_quantity as decimal(19,4)) as sales_item_quantity,
       cast(sales_item_unit_price as decimal(19,4)) as sales_item_unit_price,
       cast(discount_account_id as varchar) as discount_account_id,
       cast(discount_class_id as varchar) as discount_class_id,
       cast(account_id as varchar) as account_id, cast(item_id as varchar) as item_id,
       cast(quantity as decimal(19,4)) as quantity
from invoice_lines

-- view: stg_payments
select cast(id as varchar) as payment_id, source_relation, transaction_date, currency_id,
       cast(exchange_rate as decimal(18,8)) as exchange_rate, cast(total_amount as decimal(19,4)) as total_amount,
       cast(customer_id as varchar) as customer_id,
       cast(deposit_to_account_id as varchar) as deposit_to_account_id,
       cast(receivable_account_id as varchar) as receivable_account_id, created_at, updated_at
from payments
where not coalesce(_deleted, false)

-- view: stg_payment_lines
select cast(payment_id as varchar) as payment_id, "index", source_relation,
       cast(invoice_id as varchar) as invoice_id, cast(amount as decimal(19,4)) as amount
from payment_lines

-- view: stg_bills
select cast(id as varchar) as bill_id, source_relation, doc_number, transaction_date, due_date, currency_id,
       cast(exchange_rate as decimal(18,8)) as exchange_rate, cast(total_amount as decimal(19,4)) as total_amount,
       cast(balance as decimal(19,4)) as balance, cast(vendor_id as varchar) as vendor_id,
       cast(payable_account_id as varchar) as payable_account_id,
       cast(department_id as varchar) as department_id, created_at, updated_at
from bills
where not coalesce(_deleted, false)

-- view: stg_bill_lines
select cast(bill_id as varchar) as bill_id, "index", source_relation, cast(amount as decimal(19,4)) as amount,
       description, cast(account_expense_account_id as varchar) as account_expense_account_id,
       cast(account_expense_class_id as varchar) as account_expense_class_id,
       cast(account_expense_customer_id as varchar) as account_expense_customer_id,
       account_expense_billable_status, cast(item_expense_item_id as varchar) as item_expense_item_id,
       cast(item_expense_class_id as varchar) as item_expense_class_id,
       cast(item_expense_customer_id as varchar) as item_expense_customer_id, item_expense_billable_status
from bill_lines

-- view: stg_bill_payments
select cast(id as varchar) as bill_payment_id, source_relation, transaction_date, currency_id,
       cast(exchange_rate as decimal(18,8)) as exchange_rate, cast(total_amount as decimal(19,4)) as total_amount,
       cast(vendor_id as varchar) as vendor_id,
       cast(check_bank_account_id as varchar) as check_bank_account_id,
       cast(credit_card_account_id as varchar) as credit_card_account_id,
       cast(department_id as varchar) as department_id, created_at, updated_at
from bill_payments
where not coalesce(_deleted, false)

-- view: stg_bill_payment_lines
select cast(bill_payment_id as varchar) as bill_payment_id, "index", source_relation,
       cast(bill_id as varchar) as bill_id, cast(amount as decimal(19,4)) as amount
from bill_payment_lines
