"""SQL fragments for the reference queries that state, in plain SQL over the
same tables, what the Spark jobs must return.

DuckDB divides decimals as doubles, so exact rounded ratios are computed
on integers: ``a / b`` rounded half away from zero to ``k`` places is
``sign(a*b) * ((2*|a|*10^k + |b|) div (2*|b|)) / 10^k``.
"""

from __future__ import annotations

PERIOD = "BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'"


def div_half_up(num: str, den: str, places: int) -> str:
    """Exact ``num / den`` (integer expressions) rounded half away from zero
    to ``places``, NULL on a zero or NULL divisor, as ``DECIMAL(38, places)``."""
    scale = 10 ** places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    n, d = f"({num})::HUGEINT", f"({den})::HUGEINT"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(sign({n}) * sign({d}) * ((2 * abs({n}) * {scale} + abs({d})) // (2 * abs({d}))))"
            f"::DECIMAL(38,0) * {unit} END)")


def cents(money: str) -> str:
    """A two-place amount as an integer number of cents."""
    return f"(({money}) * 100)::HUGEINT"


def day_first(text: str) -> str:
    """Day-first text date (``DD.MM.YYYY``, ``DD-MM-YYYY``, ``D.M.YYYY``,
    blanks around ignored) as a DATE, NULL when it is not one."""
    t = f"trim({text})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%d.%m.%Y') "
            f"WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN try_strptime({t}, '%d-%m-%Y') END)::DATE")


# A coupon's discount scaled by 10^18: type 001 is promo_size, type 002 is
# promo_size * rpa_sat / (qty * 100) = promo_size * cents / (qty * 10^4).
DISCOUNT_E18 = (
    "CASE WHEN p.promo_type = '001' THEN p.promo_size::HUGEINT * 1000000000000000000 "
    "WHEN p.promo_type = '002' AND i.qty <> 0 THEN "
    "sign(p.promo_size::HUGEINT * (i.rpa_sat * 100)::HUGEINT) * sign(i.qty) * "
    "(abs(p.promo_size::HUGEINT * (i.rpa_sat * 100)::HUGEINT) * 100000000000000 // abs(i.qty)) END"
)


def discount_cents(total: str) -> str:
    """A total of such discounts rounded to two places; one that the cut-off digits may
    have pulled below half a cent counts as half a cent."""
    near = f"(sign({total}) * ((2 * abs({total}) + 1000000000000000) // 2000000000000000) * 1000000000000000)"
    exact = f"(CASE WHEN abs({total} - {near}) <= 1000 THEN {near} ELSE {total} END)"
    return div_half_up(exact, "1000000000000000000", 2)


def surviving_coupons_sql(period: str = PERIOD) -> str:
    """CTE body: one row per coupon number, first by calday, billnum,
    billitem, material, plant, discount, promo_type (NULLs last)."""
    return f"""
    SELECT * FROM (
      SELECT c.coupon_num, c.plant, c.calday, c.billnum, i.billitem, c.material,
             p.promo_id, p.promo_type, {DISCOUNT_E18} AS disc18,
             row_number() OVER (PARTITION BY c.coupon_num ORDER BY
               c.calday NULLS LAST, c.billnum NULLS LAST, i.billitem NULLS LAST,
               c.material NULLS LAST, c.plant NULLS LAST, disc18 NULLS LAST,
               p.promo_type NULLS LAST) AS rn
      FROM coupons c
      JOIN promos p ON c.coupon_promo = p.promo_id
      JOIN bills_item i ON c.billnum = i.billnum AND c.material = i.material
      WHERE c.calday {period}) WHERE rn = 1"""


def readings_sql() -> str:
    """CTE body: readings with plant and frame padding dropped and the date parsed."""
    return (f"SELECT rtrim(plant) AS plant, {day_first('date')} AS day, time, "
            f"rtrim(frame_id) AS frame_id, quantity FROM traffic")
