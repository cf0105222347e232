import random
from collections import Counter

import pytest

from cartmill.llm.components import find_connected_components
from tests.llm.support import components
from tests.support.results import rows_of

_rng = random.Random(4)
GRAPHS = {
    "nothing": [],
    "a chain, a hub, a loop and a random graph": [
        *((n, n + 1) for n in range(-200, 200)),
        *((2**40, n) for n in range(1000, 1400)),
        (5000, 5000),
        *((_rng.randrange(2000, 2600), _rng.randrange(2000, 2600)) for _ in range(400)),
    ],
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_finds_components_across_partitions(spark, edges):
    expected = components({node for edge in edges for node in edge}, edges)
    sizes = Counter(expected.values())
    result = find_connected_components(
        spark.createDataFrame(edges, "a long, b long").repartition(8), 200
    )
    assert rows_of(result) == sorted(
        (node, root, sizes[root]) for node, root in expected.items()
    )
