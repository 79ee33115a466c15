-- Line-level expense and sales reports in DuckDB SQL.

-- view: bill_expense_lines
-- uses: stg_bills, stg_bill_lines, stg_catalog_items
select h.source_relation, h.bill_id as transaction_id, l."index" as transaction_line_id, h.doc_number,
       'bill' as transaction_type, h.transaction_date, cast(null as varchar) as item_id,
       cast(null as decimal(19,4)) as item_quantity, cast(null as decimal(19,4)) as item_unit_price,
       coalesce(l.account_expense_account_id, i.expense_account_id) as account_id,
       l.account_expense_class_id as class_id, h.department_id,
       coalesce(l.account_expense_customer_id, l.item_expense_customer_id) as customer_id, h.vendor_id,
       coalesce(l.account_expense_billable_status, l.item_expense_billable_status) as billable_status,
       coalesce(l.description, i.name) as description, l.amount,
       cast(l.amount * coalesce(h.exchange_rate, 1) as decimal(26,8)) as converted_amount, h.total_amount,
       cast(h.total_amount * coalesce(h.exchange_rate, 1) as decimal(26,8)) as total_converted_amount
from stg_bill_lines l
join stg_bills h on h.source_relation = l.source_relation and h.bill_id = l.bill_id
left join stg_catalog_items i on i.source_relation = l.source_relation and i.item_id = l.item_expense_item_id

-- view: invoice_sales_lines
-- uses: stg_invoices, stg_invoice_lines, stg_catalog_items
select h.source_relation, h.invoice_id as transaction_id, l."index" as transaction_line_id, h.doc_number,
       'invoice' as transaction_type, h.transaction_date,
       coalesce(l.sales_item_item_id, l.item_id) as item_id,
       coalesce(l.quantity, l.sales_item_quantity) as item_quantity, l.sales_item_unit_price as item_unit_price,
       case when l.account_id is null then coalesce(i.income_account_id, i.expense_account_id, i.asset_account_id)
            else l.account_id end as account_id,
       coalesce(l.discount_class_id, l.sales_item_class_id) as class_id, h.department_id, h.customer_id,
       cast(null as varchar) as vendor_id, cast(null as varchar) as billable_status, l.description, l.amount,
       cast(l.amount * coalesce(h.exchange_rate, 1) as decimal(26,8)) as converted_amount, h.total_amount,
       cast(h.total_amount * coalesce(h.exchange_rate, 1) as decimal(26,8)) as total_converted_amount
from stg_invoice_lines l
join stg_invoices h on h.source_relation = l.source_relation and h.invoice_id = l.invoice_id
left join stg_catalog_items i
  on i.source_relation = l.source_relation and i.item_id = coalesce(l.sales_item_item_id, l.item_id)

-- view: expense_lines
-- uses: bill_expense_lines, account_classifications, stg_customer_list, stg_vendor_list
select 'expense' as transaction_source, b.source_relation, b.transaction_id, b.transaction_line_id, b.doc_number,
       b.transaction_type, b.transaction_date, b.item_id, b.item_quantity, b.item_unit_price, b.account_id,
       a.account_name, a.account_sub_type, a.account_number, a.parent_account_number, b.class_id,
       b.department_id, b.customer_id, c.fully_qualified_name as customer_name, c.website as customer_website,
       b.vendor_id, v.display_name as vendor_name, b.billable_status, b.description, b.amount,
       b.converted_amount, b.total_amount, b.total_converted_amount
from bill_expense_lines b
join account_classifications a
  on a.source_relation = b.source_relation and a.account_id = b.account_id and a.account_class = 'Expense'
left join stg_customer_list c on c.source_relation = b.source_relation and c.customer_id = b.customer_id
left join stg_vendor_list v on v.source_relation = b.source_relation and v.vendor_id = b.vendor_id

-- view: sales_lines
-- uses: invoice_sales_lines, account_classifications, stg_customer_list
select 'sales' as transaction_source, s.source_relation, s.transaction_id, s.transaction_line_id, s.doc_number,
       s.transaction_type, s.transaction_date, s.item_id, s.item_quantity, s.item_unit_price, s.account_id,
       a.account_name, a.account_sub_type, a.account_number, a.parent_account_number, s.class_id,
       s.department_id, s.customer_id, c.fully_qualified_name as customer_name, c.website as customer_website,
       s.vendor_id, cast(null as varchar) as vendor_name, s.billable_status, s.description, s.amount,
       s.converted_amount, s.total_amount, s.total_converted_amount
from invoice_sales_lines s
join account_classifications a
  on a.source_relation = s.source_relation and a.account_id = s.account_id and a.account_type = 'Income'
left join stg_customer_list c on c.source_relation = s.source_relation and c.customer_id = s.customer_id

-- view: expenses_sales_enhanced
-- uses: expense_lines, sales_lines
select * from expense_lines
union all
select * from sales_lines
