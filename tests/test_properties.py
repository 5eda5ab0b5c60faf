"""Properties that hold on any panel: partitioning, monotonicity and totals."""
from pyspark.sql import functions as F

from cohortlens.operators import curves, extracts
from cohortlens.plans import tables


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_ignore_partitioning(spark, odd):
    panel = tables.panel(spark, odd)
    results = []
    for parts in (1, 7):
        shuffled = panel.repartition(parts, F.rand(seed=parts))
        ev, og = extracts.repurchase_events(shuffled), extracts.originations(shuffled)
        results.append((sorted_rows(curves.quarterly_curves(ev, og)), sorted_rows(curves.annual_curves(ev, og))))
    assert results[0] == results[1]


def brute_force_grid(facts, inclusive=False):
    """Grid and carried totals computed directly from (year, age, count) facts."""
    dated = [(y, a, n) for y, a, n in facts if a is not None]
    overall = max(a for _, a, _ in dated)
    out = {}
    for year in {y for y, _, _ in dated}:
        ages = sorted((a, n) for y, a, n in dated if y == year)
        top = ages[-1][0] if inclusive else min(ages[-1][0], overall - 1)
        running, totals = 0, {}
        for a, n in ages:
            running += n
            totals[a] = running
        carried = None
        for age in range(1, top + 1):
            if age in totals:
                carried = totals[age]
            out[(year, age)] = (dict(ages).get(age), carried)
    return out


def test_grid_matches_brute_force(spark):
    # Made-up facts: negative and zero ages, gaps, a year whose first positive age
    # lies beyond the grid, a year with only age 0, and a NULL age.
    facts = [(2001, -2, 1), (2001, 0, 2), (2001, 3, 1), (2001, 7, 4), (2002, 10, 1), (2003, 0, 5),
             (2004, 1, 1), (2004, 2, 1), (2004, None, 3), (2005, 12, 2)]
    events = spark.createDataFrame(
        [(y, a, n, n * 10, n * 20) for y, a, n in facts],
        "orig_year int, loan_age int, loan_count bigint, repurchase_upb bigint, orig_upb_at_terminal bigint")
    for inclusive in (False, True):
        got = {(r.orig_year, r.loan_age): (r.loan_count, r.cum_count)
               for r in curves.cumulative_by_age(events, inclusive).collect()}
        assert got == brute_force_grid(facts, inclusive)
