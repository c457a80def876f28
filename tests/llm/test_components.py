import random

from pampa.llm.components import merged, smallest_reachable


def plain(links):
    component = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((component[a], component[b]))
        component = {n: low if c == high else c for n, c in component.items()}
    return component


def test_components_equal_a_plain_search_in_few_jobs(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-1000, 1000), 300)
    chain = list(zip(nodes, nodes[1:150]))
    links = [*chain, *((nodes[200], n) for n in nodes[201:260]), (nodes[270], nodes[270]), (-(1 << 63), (1 << 63) - 1)]
    table = spark.createDataFrame(links, "a long, b long").checkpoint()
    spark.sparkContext.setJobGroup("components", "components")
    try:
        found = smallest_reachable(table)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(dict(rows)) and dict(rows) == plain(links)
    # The session keeps a record of every job, so a search must not start one for each of its joins.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("components")) <= 15


def test_merged_links_grow_with_the_nodes_and_not_with_their_common_neighbours(spark):
    rng = random.Random(4)
    links = [(n, hub) for n in range(1000, 2000) for hub in rng.sample(range(200), 20)]
    few = merged(merged(spark.createDataFrame(links, "a long, b long")).checkpoint()).checkpoint()
    assert few.count() <= 1300  # of 1,200 nodes
    assert {tuple(r) for r in smallest_reachable(few).collect()} == {(n, 0) for link in links for n in link}
