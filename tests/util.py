import math
from collections import Counter
from contextlib import contextmanager


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql_rows):
    got, want = bag(df.collect()), bag(sql_rows)
    assert got == want, f"spark-only {list((got - want).items())[:5]} sql-only {list((want - got).items())[:5]}"


def most_rows(df):
    """The most rows that any step of a collected query passed on."""
    def steps(node):
        name = node.getClass().getSimpleName()
        below = node.children()
        nodes = [below.apply(i) for i in range(below.size())]
        if name == "AdaptiveSparkPlanExec":
            nodes = [node.executedPlan()]
        elif name.endswith("QueryStageExec"):
            nodes = [node.plan()]
        yield node
        for n in nodes:
            yield from steps(n)

    metrics = (n.metrics().get("numOutputRows") for n in steps(df._jdf.queryExecution().executedPlan()))
    return max(m.get().value() for m in metrics if m.isDefined())


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def without_broadcasts(spark):
    """Joins are planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)
