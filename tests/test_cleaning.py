"""Cleaning, peers and chart functions on small invented panels, with results worked out by hand."""

from cohortlens.operators import peers
from cohortlens.plans import queries

from test_outcomes import panel_of


def test_repurchase_peers(spark):
    def loan(name, score, ltv, code=None, seller="s", quarter="012020", purpose="P"):
        return name, "022020", seller, quarter, purpose, "O", score, ltv, code

    rows = [loan("R1", 700, 80, "06"), loan("R2", 701, 80, "06"), loan("R3", None, 80, "06"),
            loan("R4", 700, 80, "06", purpose="C"), loan("R5", 500, 10, "06"),
            loan("N1", 690, 80), loan("N2", 710, 85, seller="t"), loan("N3", 710, 76), loan("N4", 710, 84), loan("N5", 710, 84),
            loan("N6", 700, 80, quarter="042020"), loan("N7", 700, None)]
    panel = panel_of(spark, "loan_id string, act_period string, seller string, orig_date string, purpose string, "
                            "occ_stat string, cscore_b int, oltv int, zero_bal_code string", rows)
    got = {r.loan_id: tuple(r)[3:] for r in peers.repurchase_peers(panel.unionByName(panel)).collect()}
    none = (None, None, None, None)
    assert got == {"R1": ("N1", "s", -10, 0), "R2": ("N3", "s", 9, -4), "R3": none, "R4": none, "R5": ("N1", "s", 190, 70)}
