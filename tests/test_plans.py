"""Physical plans: one shuffle per aggregate, pruned scans, no Python in the hot path."""

from lines_util import line_table, with_header
from tapline.plans import reports
from tapline.plans.jobs import scan_reviews
from tapline.sources.lines import data_lines
from tapline.sources.tables import read_review_lines


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_flagship_plan(spark, sf001):
    plan = plan_text(reports.average_with_count(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan and "partial_count" in plan
    assert "ReadSchema: struct<name:string,overall:float>" in plan
    assert no_python(plan)


def test_collisions_plan_pre_aggregates_pairs(spark, sf001):
    plan = plan_text(reports.name_collisions(spark, sf001))
    assert "ReadSchema: struct<name:string,beer_id:int>" in plan
    assert plan.count("HashAggregate") >= 4
    assert no_python(plan)


def test_line_scan_plan_has_no_join_and_no_shuffle(spark, sf001):
    plan = plan_text(scan_reviews(spark, sf001))
    assert "Join" not in plan and "Exchange" not in plan
    assert no_python(plan)


def test_text_rendering_stays_in_the_jvm(spark, sf001):
    assert no_python(plan_text(reports.format_reviews(spark, sf001)))


def test_first_lines_are_skipped_by_a_filter_without_moving_lines(spark, sf001):
    plan = plan_text(data_lines(read_review_lines(spark, sf001)))
    assert "Exchange" not in plan and "Join" not in plan and "GreaterThan(line_no" in plan


def test_uneven_first_lines_are_removed_by_a_join_keyed_per_line(spark):
    # Made-up files: one holds a third of all lines.
    files = {"hot": with_header(*["A|1|2|5.0|IPA|1|2|3|4|4.5|100"] * 60)}
    files.update({f"f{i}": with_header("B|1|2|5.0|IPA|1|2|3|4|4.5|100") for i in range(60)})
    lines = line_table(spark, files).union(line_table(spark, {"late": with_header("")}, first_line_no=4))
    df = data_lines(lines)
    assert "Union" in plan_text(df)
    assert df.count() == 60 + 60


def _named_queries():
    import inspect

    from tapline.plans import insights, jobs

    found = []
    for module in (reports, insights, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "base_dir"]:
                found.append((f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return found


def test_every_named_query_plans_without_python(spark, sf001):
    queries = _named_queries()
    assert len(queries) >= 30
    for label, fn in queries:
        assert no_python(plan_text(fn(spark, sf001))), label
