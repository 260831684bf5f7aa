"""Connected components and what is built on them."""

from epiflow.operators.components import connected_components
from epiflow.operators.linkage import report_linkage_components


def test_long_chain_and_hub(spark):
    chain = [(i, i + 1) for i in range(1, 70)]
    hub = [(1000, 1000 + i) for i in range(1, 40)]
    df = spark.createDataFrame([*chain, *hub, (7, 7), (500, 500), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(df).collect()}
    assert found == {**{i: 1 for i in range(1, 71)}, **{1000 + i: 1000 for i in range(40)}, 500: 500}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_chained_reports_are_one_group(spark):
    rows = [(f"http://a.example.com/{i // 2}#{i % 2}", f"title {(i + 1) // 2}") for i in range(24)]
    found = report_linkage_components(spark.createDataFrame([*rows, (None, "title 1"), ("", "x")], "url string, title string"))
    assert {(r.component, r.component_size) for r in found.collect()} == {("http://a.example.com/0#0", 24)}
