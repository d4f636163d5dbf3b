"""Reference SQL (DuckDB) for the reports in ``timelines``: plain joins on every point in time, for small tables."""

from tidemark.plans import reference_sql as ref

_IN_FORCE = "{0}.valid_from <= {1} and ({0}.valid_to is null or {1} < {0}.valid_to)"

CLAIM_STATE_TIMELINE = f"""
with c as ({ref.INT_EXPENSE_CLAIMS_HISTORY}), e as ({ref.INT_EMPLOYEES_HISTORY}), s as ({ref.INT_SUPPLIERS_HISTORY}),
points as (
    select claim_id, valid_from as t from c where valid_from is not null
    union select c.claim_id, e.valid_from from c join e on c.employee_id = e.employee_id where e.valid_from is not null
    union select c.claim_id, s.valid_from from c join s on c.supplier_id = s.supplier_id where s.valid_from is not null),
states as (
    select c.claim_id, p.t, {{'status': c.status, 'total_amount': c.total_amount, 'currency': c.currency, 'employee_id': c.employee_id,
        'department': e.department, 'supplier_id': c.supplier_id, 'category': s.category, 'is_deleted': c.is_deleted}} as state
    from points p join c on p.claim_id = c.claim_id and {_IN_FORCE.format("c", "p.t")}
    left join e on c.employee_id = e.employee_id and {_IN_FORCE.format("e", "p.t")}
    left join s on c.supplier_id = s.supplier_id and {_IN_FORCE.format("s", "p.t")}),
starts as (select * from states window w as (partition by claim_id order by t) qualify row_number() over w = 1 or state is distinct from lag(state) over w)
select claim_id, t as valid_from, lead(t) over (partition by claim_id order by t) as valid_to, unnest(state) from starts"""

MONTH_END_ACCRUALS = f"""
with c as ({ref.INT_EXPENSE_CLAIMS_HISTORY}), e as ({ref.INT_EMPLOYEES_HISTORY}), m as ({ref.CLAIM_MILESTONES}),
ends as (select last_day(d) as month_end, last_day(d) + interval 1 day - interval 1 microsecond as t
         from generate_series(timestamp '2022-01-01', timestamp '2025-12-01', interval 1 month) g(d)),
due as (select ends.month_end, e.department, c.is_deleted, c.total_amount * case when c.currency = 'GBP' then 1 else (
            select gbp_per_unit from fx_rates r where r.currency = c.currency and r.rate_date <= ends.month_end and gbp_per_unit is not null
            order by rate_date desc, published_at desc limit 1) end as gbp
        from ends join c on {_IN_FORCE.format("c", "ends.t")} and c.status = 'approved'
        left join m on c.claim_id = m.claim_id left join e on c.employee_id = e.employee_id and {_IN_FORCE.format("e", "ends.t")}
        where m.first_paid_at is null or m.first_paid_at > ends.t)
select month_end, department, is_deleted, count(*), cast(sum(round(gbp, 2)) as decimal(38,2)), count(*) - count(gbp) from due group by all"""

APPROVED_SPEND_RESTATEMENTS = f"""
with months as (select distinct date_trunc('month', updated_at) as month, date_trunc('month', updated_at) + interval 1 month as t from raw_expense_claims where updated_at is not null),
claims as (select months.month, r.* from months join raw_expense_claims r on r._sdc_extracted_at < months.t),
staff as (select months.month, r.* from months join raw_employees r on r._sdc_extracted_at < months.t),
c as (select * from claims qualify row_number() over (partition by month, claim_id order by _sdc_extracted_at desc, updated_at desc nulls last, _sdc_lsn desc) = 1),
e as (select * from staff qualify row_number() over (partition by month, employee_id order by _sdc_extracted_at desc, updated_at desc nulls last, _sdc_lsn desc) = 1),
a as (select month, claim_id, min(updated_at) as approved_at from claims where status = 'approved' and _sdc_deleted_at is null group by all),
reported as (select c.month, e.department, count(*) as n, coalesce(sum(c.total_amount), 0) as spend
    from c join a on c.month = a.month and c.claim_id = a.claim_id and date_trunc('month', a.approved_at) = a.month
    left join e on c.month = e.month and c.employee_id = e.employee_id group by all),
restated as ({ref.MONTHLY_SPEND_BY_DEPARTMENT})
select cast(coalesce(r.month, s.month) as date), coalesce(r.department, s.employee_department), coalesce(r.n, 0), coalesce(r.spend, 0),
    coalesce(s.approved_claims, 0), coalesce(s.approved_spend, 0), coalesce(s.approved_spend, 0) - coalesce(r.spend, 0)
from reported r full join restated s on r.month = s.month and r.department is not distinct from s.employee_department"""

CLAIM_STATUS_PATHS = """
with steps as (
    select *, case when _sdc_deleted_at is not null then 'deleted' else status end as step from raw_expense_claims
    where claim_id is not null and (_sdc_deleted_at is not null or status is not null)),
changes as (
    select * from steps window w as (partition by claim_id order by updated_at nulls last, _sdc_extracted_at, _sdc_lsn, step)
    qualify step is distinct from lag(step) over w),
routes as (
    select list(step order by updated_at nulls last, _sdc_extracted_at, _sdc_lsn, step) as steps,
        list(updated_at order by updated_at nulls last, _sdc_extracted_at, _sdc_lsn, step) as starts
    from changes group by claim_id)
select array_to_string(steps, ' > '), len(steps), count(*), median((epoch_us(starts[-1]) - epoch_us(starts[1])) / 1000000) from routes group by 1, 2"""

REPEATED_EXPENSE_LINES = f"""
select l.line_item_id, l.claim_id, c.employee_id, l.currency, l.amount, l.created_at,
    lag(l.line_item_id) over w as earlier_line, lag(l.claim_id) over w as earlier_claim, l.claim_id = lag(l.claim_id) over w
from ({ref.INT_EXPENSE_LINE_ITEMS_CURRENT}) l join ({ref.INT_EXPENSE_CLAIMS_CURRENT}) c on l.claim_id = c.claim_id
where not l.is_deleted and not c.is_deleted and l.amount is not null and l.currency is not null and l.created_at is not null and c.employee_id is not null
window w as (partition by c.employee_id, l.currency, l.amount order by l.created_at, l.line_item_id)
qualify l.created_at <= lag(l.created_at) over w + interval 7 day"""
