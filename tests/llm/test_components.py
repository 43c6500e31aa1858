"""Connected components against a plain search."""

import random

from tripmart.llm.components import connected_components


def reachable(links):
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_components_of_chains_rings_stars_and_random_links(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 120)]
    ring = [(200, 203), (203, 201), (201, 202), (202, 200)]
    star = [(350, i) for i in range(300, 340)]
    loose = [(draw.randrange(400, 480), draw.randrange(400, 480)) for _ in range(50)]
    links = [(a, b) for a, b in chain + ring + star + star + loose if a != b]
    rows = links + [(7, 7), (8, None), (None, None)]
    found = connected_components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert len(found) == len({row["node"] for row in found})
    assert {row["node"]: row["component_id"] for row in found} == reachable(links)


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
