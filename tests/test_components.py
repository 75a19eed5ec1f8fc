"""Connected components against a plain breadth-first search."""

import random

from salesvault.operators.components import connected_components


def search(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_a_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    links = list(zip(order, order[1:]))
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1000), 0)


def test_random_graph_with_odd_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    links += [(None, 3), (4, None), (7, 7), links[0], links[0][::-1]] + [(1000, n) for n in range(1001, 1200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == search(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []
