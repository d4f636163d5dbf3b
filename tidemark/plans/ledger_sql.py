"""Reference SQL (DuckDB) for the books, the line-item fact and the supplier master: plain comparisons, for small tables."""

from tidemark.plans import reference_sql as ref

_IN_FORCE = "{0}.valid_from <= {1} and ({0}.valid_to is null or {1} < {0}.valid_to)"

# State of every claim at the end of every day on which it was captured, and of the day before, each found by itself.
ACCOUNTING_EXPORT = """
with days as (select distinct claim_id, cast(_sdc_extracted_at as date) as d from raw_expense_claims),
ends as (select claim_id, d, d as until from days union all select claim_id, d, d - 1 from days),
states as (
    select e.d, e.until = e.d as today, r.*, r._sdc_deleted_at is null and coalesce(r.status in ('approved', 'paid'), false) as booked
    from ends e join raw_expense_claims r on e.claim_id = r.claim_id and cast(r._sdc_extracted_at as date) <= e.until
    qualify row_number() over (partition by e.claim_id, e.d, e.until order by r._sdc_extracted_at desc, r.updated_at desc nulls last, r._sdc_lsn desc) = 1),
n as (from states where today and booked), b as (from states where not today and booked)
select cast(coalesce(n.d, b.d) as date), coalesce(n.claim_id, b.claim_id),
    case when b.claim_id is null then 'create' when n.claim_id is null then 'void' else 'update' end,
    case when n.claim_id is null then b.employee_id else n.employee_id end, case when n.claim_id is null then b.supplier_id else n.supplier_id end,
    case when n.claim_id is null then b.total_amount else n.total_amount end, case when n.claim_id is null then b.currency else n.currency end,
    case when n.claim_id is null then b.status else n.status end
from n full join b on n.claim_id = b.claim_id and n.d = b.d
where (n.employee_id, n.supplier_id, n.total_amount, n.currency, n.status) is distinct from (b.employee_id, b.supplier_id, b.total_amount, b.currency, b.status)
    or n.claim_id is null or b.claim_id is null"""

# Opening and closing are looked up at their moments; flows come from neighbouring versions.
PAYABLES_ROLL_FORWARD = f"""
with h as ({ref.INT_EXPENSE_CLAIMS_HISTORY}), m as ({ref.CLAIM_MILESTONES}),
v as (select h.claim_id, h.valid_from, h.valid_to, h.currency, coalesce(h.total_amount, 0) as amount, m.first_paid_at as paid,
        coalesce(h.status = 'approved', false) and not h.is_deleted and (m.first_paid_at is null or h.valid_from < m.first_paid_at) as owed
    from h left join m on h.claim_id = m.claim_id where h.valid_from is not null and h.valid_from is distinct from h.valid_to),
p as (select *, lag(owed) over w as was, lag(amount) over w as old, lag(currency) over w as old_currency from v window w as (partition by claim_id order by valid_from)),
flows as (
    select date_trunc('month', valid_from) as month, currency, case when was then 'edited' else 'approved' end as kind, amount from p where owed
    union all select date_trunc('month', valid_from), old_currency, case when owed then 'edited' when valid_from = paid then 'paid' else 'withdrawn' end,
        case when owed then -old else old end from p where was),
months as (select cast(d as timestamp) as month from generate_series(timestamp '2022-01-01', timestamp '2025-12-01', interval 1 month) g(d)),
balance as (select months.month, v.currency,
        sum(case when {_IN_FORCE.format("v", "months.month - interval 1 microsecond")} then amount end) as opening,
        sum(case when {_IN_FORCE.format("v", "months.month + interval 1 month - interval 1 microsecond")} then amount end) as closing,
        count(case when {_IN_FORCE.format("v", "months.month + interval 1 month - interval 1 microsecond")} then 1 end) as open_claims
    from months join v on v.owed and v.valid_from < months.month + interval 1 month and (v.valid_to is null or v.valid_to >= months.month) group by all),
sums as (select month, currency, coalesce(sum(amount) filter (kind = 'approved'), 0) as approved, coalesce(sum(amount) filter (kind = 'edited'), 0) as edited,
    coalesce(sum(amount) filter (kind = 'paid'), 0) as paid, coalesce(sum(amount) filter (kind = 'withdrawn'), 0) as withdrawn from flows group by all)
select cast(b.month as date), b.currency, coalesce(opening, 0), coalesce(approved, 0), coalesce(edited, 0), coalesce(paid, 0), coalesce(withdrawn, 0), coalesce(closing, 0), open_claims
from balance b left join sums s on b.month = s.month and b.currency is not distinct from s.currency"""

APPROVED_VERSUS_NOW = f"""
with c as ({ref.INT_EXPENSE_CLAIMS_HISTORY}), l as ({ref.INT_EXPENSE_LINE_ITEMS_HISTORY}),
a as (select claim_id, first_approved_at as t from ({ref.CLAIM_MILESTONES}) where first_approved_at is not null),
b as (select a.claim_id, l.* exclude (claim_id) from a join l on a.claim_id = l.claim_id and {_IN_FORCE.format("l", "a.t")} and not l.is_deleted),
n as (select x.* from ({ref.INT_EXPENSE_LINE_ITEMS_CURRENT}) x join a on x.claim_id = a.claim_id where not is_deleted),
lines as (select coalesce(b.claim_id, n.claim_id) as claim_id, sum(b.amount) as old, sum(n.amount) as new,
        count(*) filter (b.line_item_id is null) as added, count(*) filter (n.line_item_id is null) as removed,
        count(*) filter (b.line_item_id is not null and n.line_item_id is not null and (
            b.amount is distinct from n.amount or b.currency is distinct from n.currency or b.category is distinct from n.category
            or b.description is distinct from n.description or b.receipt_url is distinct from n.receipt_url)) as edited
    from b full join n on b.claim_id = n.claim_id and b.line_item_id = n.line_item_id group by 1)
select a.claim_id, a.t, c.total_amount, x.total_amount, coalesce(old, 0), coalesce(new, 0), coalesce(added, 0), coalesce(removed, 0), coalesce(edited, 0)
from a join c on a.claim_id = c.claim_id and {_IN_FORCE.format("c", "a.t")}
join ({ref.INT_EXPENSE_CLAIMS_CURRENT}) x on a.claim_id = x.claim_id left join lines on a.claim_id = lines.claim_id"""

FCT_EXPENSE_LINE_ITEMS = f"""
select l.line_item_id, l.claim_id, l.description, l.amount, l.currency, l.category, l.receipt_url is not null, l.updated_at, l.is_deleted,
    f.employee_id, f.employee_department, f.supplier_id, f.supplier_category, f.latest_status, f.approved_at, f.paid_at, f.is_deleted,
    round(l.amount * case when l.currency = 'GBP' then 1 else (
        select gbp_per_unit from fx_rates r where r.currency = l.currency and r.rate_date <= cast(coalesce(f.approved_at, l.updated_at) as date)
        and gbp_per_unit is not null order by rate_date desc, published_at desc limit 1) end, 2)
from ({ref.INT_EXPENSE_LINE_ITEMS_CURRENT}) l left join fct_expense_claims f on l.claim_id = f.claim_id"""

SUPPLIER_MASTER = f"""
with recursive s as (select distinct supplier_id, country,
        translate(replace(vat_number, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as vat,
        translate(trim(supplier_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as name
    from raw_suppliers),
links as (select distinct a.supplier_id as a, b.supplier_id as b from s a join s b on a.vat = b.vat and a.vat != ''
    union select distinct a.supplier_id, b.supplier_id from s a join s b on a.name = b.name and a.country = b.country and a.name != '' and a.country != ''),
reach(a, b) as (select supplier_id, supplier_id from s union select reach.a, links.b from reach join links on reach.b = links.a),
g as (select a as supplier_id, min(b) as master_id, count(distinct b) as suppliers from reach group by a),
spend as (select master_id, sum(total_amount) as spend from ({ref.INT_EXPENSE_CLAIMS_CURRENT}) c join g on c.supplier_id = g.supplier_id
    where status in ('approved', 'paid') group by 1)
select supplier_id, g.master_id, suppliers, spend from g left join spend on g.master_id = spend.master_id"""
