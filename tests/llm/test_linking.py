"""Record linkage tests using 1-D points, which are linked if they are at most `MAX_LINK_DISTANCE` apart."""

import random
from itertools import combinations

import numpy as np

from tests.llm.corpora import compute_expected_components
from walletwatch.llm.linking import RECORD_SCHEMA, group_records
from walletwatch.llm.tasks import prepare_workers

MAX_LINK_DISTANCE = 1000


def run_linking(
    spark, points: dict[int, int], buckets: dict[int, list[int]], tile_members: int
):
    """Return (id, component_id) pairs and the comparison count, given each ID's point and each point's buckets."""
    n_comparisons = spark.sparkContext.accumulator(0)
    max_distance = MAX_LINK_DISTANCE

    def find_close_pairs(contents, left, right):
        coords = contents.flatten().to_numpy()
        n_comparisons.add(len(left) * len(right))
        left_indices, right_indices = np.nonzero(
            abs(coords[left, None] - coords[right]) <= max_distance
        )
        return left[left_indices], right[right_indices]

    prepare_workers(spark)
    rows = [
        (record_id, 1, str(point).encode(), True, buckets[point])
        for record_id, point in points.items()
    ]
    contents_df = spark.createDataFrame(
        [(record_id, [point]) for record_id, point in points.items()],
        "id long, content array<long>",
    )
    result_rows = group_records(
        spark.createDataFrame(rows, RECORD_SCHEMA),
        contents_df,
        find_close_pairs,
        tile_members,
    ).collect()
    return (
        sorted((row.id, row.component_id) for row in result_rows),
        n_comparisons.value,
    )


def test_dense_component_needs_few_comparisons_per_record(spark):
    points = {i: i for i in range(MAX_LINK_DISTANCE)}
    components, n_comparisons = run_linking(
        spark, points, dict.fromkeys(points, [0]), tile_members=20
    )
    assert components == [
        (record_id, 0) for record_id in points
    ] and n_comparisons < 3 * 20 * len(points)


def test_finds_links_between_distant_tiles(spark, as_if_large):
    first_cluster = list(range(60))
    second_cluster = list(range(50 * MAX_LINK_DISTANCE, 50 * MAX_LINK_DISTANCE + 30))
    chained_points = list(
        range(MAX_LINK_DISTANCE, 12 * MAX_LINK_DISTANCE, MAX_LINK_DISTANCE)
    )
    isolated_points = list(
        range(100 * MAX_LINK_DISTANCE, 130 * MAX_LINK_DISTANCE, 3 * MAX_LINK_DISTANCE)
    )
    paired_points = [
        start + offset
        for start in range(
            200 * MAX_LINK_DISTANCE, 240 * MAX_LINK_DISTANCE, 5 * MAX_LINK_DISTANCE
        )
        for offset in (0, 1)
    ]
    coords = (
        first_cluster
        + second_cluster
        + chained_points
        + isolated_points
        + paired_points
    )
    rng = random.Random(0)
    points = dict(
        zip(
            rng.sample(range(10_000), len(coords) + 20),
            coords + rng.sample(coords, 20),
            strict=True,
        )
    )
    buckets = {coord: sorted({rng.randrange(3), 1}) for coord in coords}

    edges = [
        (src, dst)
        for src, dst in combinations(points, 2)
        if abs(points[src] - points[dst]) <= MAX_LINK_DISTANCE
    ]
    expected = sorted(
        (record_id, component_id)
        for record_id, (_, component_id) in compute_expected_components(
            points, edges
        ).items()
    )
    assert run_linking(spark, points, buckets, tile_members=6)[0] == expected
