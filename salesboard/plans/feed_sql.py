"""Plain SQL statements of what the feed plans return, for cross-checking (DuckDB)."""

from __future__ import annotations

MESSAGES_CTE = r"""m0 as (
  select feed_offset, received_at, payload,
         coalesce(try(json_valid(payload)), false)
           and try(json_type(payload)) = 'OBJECT'
           and trim(payload) like '{%}' as ok
  from payment_feed
),
m1 as (
  select *,
    case when ok then json_type(payload, '$.payment_id') end as pid_t,
    case when ok then payload->>'$.payment_id' end as pid_s,
    case when ok then json_type(payload, '$.transaction_date') end as ts_t,
    case when ok then payload->>'$.transaction_date' end as ts_s,
    case when ok then coalesce(json_type(payload, '$.amt'), json_type(payload, '$.amount')) end as amt_t,
    case when ok then (case when json_type(payload, '$.amt') is not null then payload->>'$.amt'
                            else payload->>'$.amount' end) end as amt_s,
    case when ok then payload->>'$.id_order' end as id_order,
    case when ok then payload->>'$.product' end as product,
    case when ok then payload->>'$.method' end as payment_method
  from m0
),
m2 as (
  select *,
    case when pid_t in ('BIGINT', 'UBIGINT') then try_cast(pid_s as bigint) end as payment_id,
    case
      when ts_t is null or ts_t = 'NULL' then null
      when ts_t in ('BIGINT', 'UBIGINT') then make_timestamp(cast(ts_s as bigint) * 1000) - interval 7 hour
      when ts_t = 'VARCHAR' and regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
        then try_cast(replace(ts_s, 'T', ' ') as timestamp)
      when ts_t = 'VARCHAR' and regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        then try_cast(ts_s as timestamp)
      when ts_t = 'VARCHAR' and regexp_full_match(ts_s, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
        then try_strptime(ts_s, '%m/%d/%Y %H:%M:%S')
    end as transaction_date,
    case
      when amt_t is null or amt_t = 'NULL' then null
      when amt_t in ('DOUBLE', 'BIGINT', 'UBIGINT') then cast(cast(amt_s as decimal(38,10)) as decimal(18,2))
      when amt_t = 'VARCHAR' and regexp_full_match(amt_s, '-?\$?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?')
        then cast(cast(replace(replace(amt_s, '$', ''), ',', '') as decimal(38,10)) as decimal(18,2))
    end as amt
  from m1
),
messages as (
  select *,
    case
      when not ok then 'not_json'
      when payment_id is null then 'no_payment_id'
      when ts_t is not null and ts_t <> 'NULL' and transaction_date is null then 'bad_time'
      when amt_t is not null and amt_t <> 'NULL' and amt is null then 'bad_amount'
    end as reason
  from m2
),
typed as (
  select payment_id, id_order, transaction_date, product, amt, payment_method, received_at, feed_offset
  from (
    select *, row_number() over (partition by payment_id order by feed_offset) as rn
    from messages where reason is null
  ) where rn = 1
)"""

INGEST_PAYMENT_FEED_SQL = f"with {MESSAGES_CTE} select * from typed"

FEED_QUARANTINE_SUMMARY_SQL = f"""with {MESSAGES_CTE}
select reason, cast(count(*) as bigint) as messages, min(feed_offset) as first_offset,
       max(feed_offset) as last_offset
from messages where reason is not null group by reason"""

FEED_WAREHOUSE_RECONCILIATION_SQL = f"""with {MESSAGES_CTE}
select f.payment_id, cast(count(p.payment_id) as bigint) as warehouse_rows,
       case when count(p.payment_id) = 0 then 'feed_only'
            when bool_and(p.id_order is not distinct from f.id_order
                          and p.transaction_date is not distinct from f.transaction_date
                          and p.product is not distinct from f.product
                          and p.amt is not distinct from f.amt) then 'match'
            else 'mismatch' end as status
from typed f left join payments p on p.payment_id = f.payment_id
group by f.payment_id"""

MERGE_FEED_INTO_PAYMENTS_SQL = f"""with {MESSAGES_CTE}
select payment_id, id_order, transaction_date, product, amt, payment_method, loaded_at from payments
union all
select payment_id, id_order, transaction_date, product, amt, payment_method, received_at from typed
where payment_id not in (select payment_id from payments)"""
