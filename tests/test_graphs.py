"""Test similarity joins and graph algorithms on adversarial inputs."""

import random

import pytest
from foreblock.operators.graphs import connected_components, rating_core
from foreblock.session import ROWS_PER_SHARD_KEY, temporary_settings
from foreblock.sources.tables import SCHEMAS
from foreblock.sources.workspace import materialize
from tests.support import rows


def create_pairs_df(spark, subnets_by_victim: dict[int, set[str]]):
    pairs = [
        (victim, subnet)
        for victim, subnets in subnets_by_victim.items()
        for subnet in subnets
    ]
    return materialize(spark.createDataFrame(pairs, "victim_id bigint, subnet string"))


def random_sets(seed: int) -> dict[int, set[str]]:
    """Generate sets of widely varying size with skewed token frequencies, including duplicates and near-duplicates."""
    rng = random.Random(seed)
    sets = [
        {str(int(rng.paretovariate(0.4))) for _ in range(rng.choice([3, 5, 8, 15, 60]))}
        for _ in range(90)
    ]
    sets += [
        sets[rng.randrange(6)] | {f"own{copy}-{extra}" for extra in range(copy % 3)}
        for copy in range(50)
    ]
    rng.shuffle(sets)
    return dict(enumerate(sets))


def expected_components(edges: list[tuple]) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge[:2]}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


@pytest.fixture(params=[250_000, 200], ids=["direct", "crowded"])
def crowd_limit(spark, request):
    """Set the rows-per-shard limit. At the lower limit, a token that appears in 15 prefixes is a hot key."""
    with temporary_settings(spark, {ROWS_PER_SHARD_KEY: request.param}):
        yield


def test_connected_components_of_long_chain_star_and_pair(spark, tiny_shards):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 250) for leaf in range(200, 250)),
        (301, 300),
        (300, 301),
    ]
    assert rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ) == expected_components(edges)


def test_k_core_prunes_until_convergence(spark):
    core_edges = [(victim, subnet) for victim in (0, 1) for subnet in "ab"]
    chain_edges = [
        (victim, f"t{victim + step}") for victim in range(1, 7) for step in (0, 1)
    ]
    ratings = [(6, *edge, 1.0) for edge in core_edges + chain_edges] + [
        (7, *edge, 1.0) for edge in chain_edges
    ]
    core = rating_core(spark.createDataFrame(ratings, SCHEMAS["ratings"]), minimum=2)
    assert rows(core) == [(6, *edge, 1.0) for edge in core_edges]
