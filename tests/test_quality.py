"""Quality rules on rows with planted violations."""


from chargegrid.operators.quality import accepted_values, not_null, relationships, run_checks, unique


def test_rule_counts(spark):
    df = spark.createDataFrame(
        [(1, "A", "x"), (1, "B", "x"), (2, None, "y"), (None, "C", "z"), (3, "C", None)],
        "id int, status string, parent string",
    )
    parents = spark.createDataFrame([("x",), ("y",)], "parent string")
    rules = (
        not_null("id", "status")
        + unique("id", "status")
        + [accepted_values("status", ["A", "B"]), relationships("parent", parents, "parent")]
    )
    got = {(r.column_name, r.rule): r.failures for r in run_checks(df, "m", rules).collect()}
    assert got == {
        ("id", "not_null"): 1,
        ("status", "not_null"): 1,
        ("id", "unique"): 1,
        ("status", "unique"): 1,
        ("status", "accepted_values"): 1,
        ("parent", "relationships"): 1,
    }


def test_report_has_one_row_per_declared_check(spark, data_root):
    import os

    from chargegrid import jobs

    report = jobs.data_quality_report(spark, os.path.join(data_root, "sf0.001"))
    rows = report.collect()
    assert len(rows) == 95
    assert len({(r.model, r.column_name, r.rule) for r in rows}) == 95
    assert all(r.passed == (r.failures == 0) for r in rows)
