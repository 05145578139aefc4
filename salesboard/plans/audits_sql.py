"""Plain SQL statements of what the data-quality audits return, for cross-checking (DuckDB)."""

from __future__ import annotations

LATE_PAYMENTS_AUDIT_SQL = """with d as (select distinct payment_id, transaction_date, loaded_at from payments)
select payment_id, transaction_date, loaded_at,
       cast(trunc(date_diff('microsecond', transaction_date, loaded_at) / 60000000.0) as bigint) as delay_minutes,
       case when transaction_date > loaded_at then 'future' else 'late' end as kind
from d
where transaction_date is not null
  and (loaded_at > transaction_date + interval 60 minute or transaction_date > loaded_at)"""

UNMATCHED_PRODUCTS_AUDIT_SQL = """select product, cast(count(*) as bigint) as rows,
       cast(coalesce(sum(amt), 0) as decimal(28,2)) as cash,
       min(transaction_date) as first_seen, max(transaction_date) as last_seen
from payments t
where not exists (select 1 from products p where p.product = t.product)
group by product"""

PRODUCT_DIMENSION_CONFLICTS_SQL = """select product, cast(count(*) as bigint) as copies,
       cast((select count(*) from (select distinct category from products p2 where p2.product = p.product))
            as bigint) as categories,
       cast((select count(*) from (select distinct num_payments from products p2 where p2.product = p.product))
            as bigint) as plans,
       (select count(*) from (select distinct category, num_payments from products p2
                              where p2.product = p.product)) = 1 as identical
from products p group by product having count(*) > 1"""

PAYMENTS_QUALITY_PROFILE_SQL = """with t as (select * from payments),
m as (
  select
    count(*) as "rows",
    count(*) - (select count(*) from (select distinct * from payments)) as repeated_rows,
    count_if(id_order is null) as null_id_order,
    count_if(regexp_matches(id_order, '^\\s|\\s$')) as padded_id_order,
    count_if(transaction_date is null) as null_transaction_date,
    count_if(product is null) as null_product,
    count_if(product is not null and not exists (select 1 from products p where p.product = t.product))
      as unmatched_product,
    count_if(amt is null) as null_amt,
    count_if(amt <= 0) as nonpositive_amt,
    count_if(amt > 0 and amt <= 10) as at_most_min_amount,
    count_if(transaction_date > loaded_at) as future_dated,
    count_if(loaded_at > transaction_date + interval 60 minute) as late_loaded
  from t
)
unpivot m on columns(*) into name metric value value"""

DUPLICATE_PAYMENT_ROWS_SQL = """select payment_id, cast(count(*) as bigint) as copies,
       (select count(*) from (select distinct * from payments p2 where p2.payment_id = p.payment_id)) = 1
         as identical,
       cast(case when (select count(*) from (select distinct * from payments p2
                                              where p2.payment_id = p.payment_id)) = 1 and min(amt) is not null
                 then (count(*) - 1) * min(amt) end as decimal(28,2)) as extra_cash
from payments p group by payment_id having count(*) > 1"""

EXCLUSION_AUDIT_SQL = """select e.exclusion_id, e.campaign_id, trim(e.id_order) as clean_id,
       cast((select count(*) from payments t where t.id_order = trim(e.id_order)) as bigint) as matched_rows,
       exists (select 1 from order_exclusions o where trim(o.id_order) = trim(e.id_order)
               and o.campaign_id = e.campaign_id and o.exclusion_id < e.exclusion_id) as repeated
from order_exclusions e"""

RENEWAL_PRODUCT_FLAGS_SQL = """select product, category, num_payments,
       lower(product) like '%renewal%' as is_renewal,
       case when lower(product) like '%renewal%' then 'renewal' else 'new' end as segment,
       category = 'Coaching' as in_report_category
from products"""

FORMATTED_AMOUNTS_SQL = """with n as (select payment_id, amt, cast(trunc(amt) as bigint) as n from payments)
select payment_id, amt,
       case when n is null or n = 0 then '-' when n > 0 then '$' || format('{:,}', n)
            else '$(' || format('{:,}', -n) || ')' end as cash_text,
       case when n is null or n = 0 then '-' when n > 0 then format('{:,}', n)
            else '(' || format('{:,}', -n) || ')' end as count_text
from n"""

LOAD_PAYMENTS_SQL = """select payment_id, id_order, transaction_date, product, amt, payment_method, loaded_at
from payments"""

LOAD_PRODUCTS_SQL = "select product, category, num_payments from products"
