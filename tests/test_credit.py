import pytest
from pyspark.sql import functions as F

from tallyframe.plans import credit
from tallyframe.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("clean_applications", credit.clean_applications,
     f"SELECT * EXCLUDE (applied_ts) FROM ({credit.CLEAN_APPLICATIONS_SQL})"),
    ("current_loan_status", credit.current_loan_status, credit.CURRENT_LOAN_STATUS_SQL),
    ("loan_outcomes", credit.loan_outcomes, credit.LOAN_OUTCOMES_SQL),
    ("outcome_window", credit.outcome_window, credit.OUTCOME_WINDOW_SQL),
    ("no_hit_population", credit.no_hit_population, credit.NO_HIT_POPULATION_SQL),
    ("vintage_curves", credit.vintage_curves, credit.VINTAGE_CURVES_SQL),
    ("vintage_deterioration", credit.vintage_deterioration, credit.VINTAGE_DETERIORATION_SQL),
    ("employer_risk", credit.employer_risk, credit.EMPLOYER_RISK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_credit_matches_sql(spark, sf_small, name, job, sql):
    assert_same(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("name,job,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_credit_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), duck(odd), sql)


def test_merge_in_batches_equals_one_run(spark, sf_small):
    reports = read_table(spark, sf_small, "loan_status")
    whole = credit.merge_loan_reports(None, reports)
    first = reports.where(F.col("reported_ts") < "2023-06-01")
    rest = reports.where(F.col("reported_ts") >= "2023-06-01")
    staged = credit.merge_loan_reports(credit.merge_loan_reports(None, rest), first)
    assert sorted(whole.collect()) == sorted(staged.collect())


def test_vintage_rates_never_fall(spark, sf_small):
    rows = credit.vintage_curves(spark, sf_small).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r.cohort, []).append((r.mob, r.bad_rate))
    for cells in by_cohort.values():
        cells.sort()
        assert [m for m, _ in cells] == list(range(1, len(cells) + 1))
        rates = [b for _, b in cells]
        assert rates == sorted(rates)
