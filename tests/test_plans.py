"""Physical-plan checks: JVM-side operators, partial aggregation, pushed filters."""

from seriesvault.plans import analytics, history
from seriesvault.plans.model import HistoryModel
from seriesvault.sources.tables import Inputs
from tests.helpers import rows_of

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_plans_stay_in_the_jvm(spark, data_dir):
    model = HistoryModel(Inputs(spark, data_dir))
    for df in (model.folded, model.pairs, history.revision_log(spark, data_dir), model.fact):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "CartesianProduct" not in plan


def test_fold_combines_before_the_shuffle(spark, data_dir):
    plan = _plan(HistoryModel(Inputs(spark, data_dir)).folded)
    assert "partial_max_by" in plan and "partial_min" in plan


def test_changes_and_gaps_fold_the_rows_once(spark, data_dir):
    for job in (analytics.monthly_change, analytics.yearly_change, analytics.series_gaps):
        assert _plan(job(spark, data_dir)).count("partial_max_by") == 1


def test_revised_values_come_from_one_pass_over_the_rows(spark, data_dir):
    assert _plan(HistoryModel(Inputs(spark, data_dir))._revised).count("partial_max_by") == 1


def test_values_are_numbered_like_the_fact(spark, data_dir):
    model = HistoryModel(Inputs(spark, data_dir))
    values = model.numbered_values
    assert "area_id" not in values.columns
    assert rows_of(values) == rows_of(model.fact.select(*values.columns))
