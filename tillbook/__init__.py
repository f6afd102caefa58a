"""Retail warehouse jobs on Spark.

Loads receipts, receipt heads and visitor-counter readings month by month,
reloads stores, promotions, promotion types and coupons from delivered CSV
lines with a reject limit, and builds a per-store mart of turnover, coupon
discounts, receipts, visitors and ratios for any closed period.  Around the
mart sit data-quality audits, sales reports, approximate summaries and
streaming variants of the loads.
"""

DEFAULT_PERIOD_START = "2021-01-01"
DEFAULT_PERIOD_END = "2021-02-28"
DEFAULT_WINDOW_START = "2021-01-01"
DEFAULT_WINDOW_END = "2021-03-01"
