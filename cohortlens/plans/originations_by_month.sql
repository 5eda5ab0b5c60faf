-- Loan count and original balance per origination month, in Spark SQL over
-- the registered loan_perf view.  A month text is 5 or 6 digits: the last
-- four are the year and the rest the month.  Each loan counts at its earliest
-- reported month (ties kept); balances are rounded per row before summing.
WITH parsed AS (
  SELECT loan_id, orig_upb,
         CASE WHEN length(act_period) IN (5, 6) AND translate(act_period, '0123456789', '') = ''
                   AND try_cast(left(act_period, length(act_period) - 4) AS INT) BETWEEN 1 AND 12
                   AND try_cast(right(act_period, 4) AS INT) >= 1
              THEN make_date(try_cast(right(act_period, 4) AS INT),
                             try_cast(left(act_period, length(act_period) - 4) AS INT), 1) END AS act_month,
         CASE WHEN length(orig_date) IN (5, 6) AND translate(orig_date, '0123456789', '') = ''
                   AND try_cast(left(orig_date, length(orig_date) - 4) AS INT) BETWEEN 1 AND 12
                   AND try_cast(right(orig_date, 4) AS INT) >= 1
              THEN make_date(try_cast(right(orig_date, 4) AS INT),
                             try_cast(left(orig_date, length(orig_date) - 4) AS INT), 1) END AS orig_dated
  FROM loan_perf
  WHERE loan_id IS NOT NULL
), firsts AS (
  SELECT *, rank() OVER (PARTITION BY loan_id ORDER BY act_month) AS r
  FROM parsed
  WHERE act_month IS NOT NULL
)
SELECT year(orig_dated) AS orig_year,
       orig_dated,
       make_date(year(orig_dated), quarter(orig_dated) * 3, 1) AS orig_quarter,
       count(*) AS orig_loan_count,
       sum(CAST(round(orig_upb, 0) AS BIGINT)) AS orig_upb
FROM firsts
WHERE r = 1
GROUP BY 1, 2, 3
