import random

import pytest
from pyspark.sql.functions import col

from starsieve.llm import queries
from starsieve.llm.neighbours import with_component_id
from starsieve.llm.simhash import (
    find_fingerprint_edges,
    find_near_duplicate_groups,
    compute_pivot_distances,
    drop_near_duplicates,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_dataframe,
    sort_rows,
    min_component_ids,
    find_near_duplicate_pairs,
    make_edge_case_rows,
    make_sentence,
    simhash,
    collect_tuples,
)


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


@pytest.mark.parametrize(("max_distance", "tile_side"), [(2, 8), (3, 512)])
def test_connected_components_match_reference(spark, max_distance, tile_side):
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for step in range(900):
        base_fingerprint = (
            fingerprints[2] if step % 3 == 0 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    nodes = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "id bigint, node bigint"
    )
    pivot_distances = compute_pivot_distances(nodes, col("id"))
    components = with_component_id(
        pivot_distances,
        find_fingerprint_edges(pivot_distances, max_distance, tile_side),
    )
    expected_ids = min_component_ids(
        list(range(len(fingerprints))),
        find_near_duplicate_pairs(fingerprints, max_distance),
    )
    assert dict(collect_tuples(components, "node", "component_id")) == dict(
        zip(map(signed, fingerprints), expected_ids)
    )


def test_fingerprints_edge_cases_and_groups_texts_without_words(spark):
    expected = [
        (i, signed(simhash(text)), 0 if i in range(4) else i)
        for i, text in make_edge_case_rows()
    ]
    assert collect_tuples(
        find_near_duplicate_groups(make_dataframe(spark, make_edge_case_rows()))
    ) == sort_rows(expected)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = make_sentence(1, 5000)
    other_text = make_sentence(2, 60)
    assert (
        0 < (simhash(text) ^ simhash(f"{text} and a few more words")).bit_count() <= 2
    )
    rows = [(7, text), (5, f"{text} and a few more words"), (None, text.upper())]
    rows += [
        (9, other_text),
        (9, other_text),
        (9, "same id"),
        (None, "no id"),
        (3, None),
        (4, ""),
    ]
    expected = [rows[1], (9, other_text), (9, "same id"), (None, "no id"), (3, None)]
    deduplicated = drop_near_duplicates(make_dataframe(spark, rows))
    assert collect_tuples(deduplicated) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
