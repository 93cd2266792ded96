import itertools
import math
from random import Random

import numpy as np
import pytest

from riskloom.llm import hyperminhash, queries, queries_sql, tiles
from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import NearDuplicateDetector, shingle_hashes
from riskloom.operators import skew
from riskloom.session import settings
from riskloom.sources.scratch import ScratchDirectory
from tests.llm.support import documents, generate_random_words, smallest_reachable
from tests.support import assert_matches_sql, assert_rows, collect_stage_metrics, table


def brute_force_duplicates(texts, shingle_size):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = smallest_reachable(range(len(shingle_sets)), edges)
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in roots.items()]


def make_texts_near_threshold():
    rng = Random(1)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ONE ",
        "É",
        "é",
        "a b",
        "b a",
        "a\u00a0b",
        "a a a",
        "a a",
    ]
    for length in (6, 11, 40, 90, 700):
        original = generate_random_words(rng, length)
        for _ in range(30):
            edited = list(original)
            for position in rng.sample(range(length), rng.randint(0, 1 + length // 12)):
                edited[position] = generate_random_words(rng, 1)[0]
            texts.append(" ".join(edited))
    sliding_words = generate_random_words(rng, 500)
    shared_prefix = generate_random_words(rng, 80)
    texts += [" ".join(sliding_words[i : i + 100]) for i in range(0, 400, 10)]
    texts += [
        " ".join(shared_prefix + generate_random_words(rng, rng.randint(6, 30)))
        for _ in range(80)
    ]
    long_doc = generate_random_words(rng, 60_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:54_000]),
        " ".join(long_doc[:30_000]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(shingle_words=2, block_size=4, max_blocks=3),
    ],
    ids=["plain", "tiled and crowded"],
)
def test_components_match_brute_force(spark, finder):
    texts = make_texts_near_threshold()
    assert_rows(
        finder.find(documents(spark, texts)),
        brute_force_duplicates(texts, finder.shingle_words),
    )


def test_near_duplicate_groups_matches_reference_sql(spark, tables, corpus):
    groups_df = queries.near_duplicate_groups(spark, tables)
    assert_matches_sql(groups_df, corpus, queries_sql.NEAR_DUPLICATE_GROUPS)


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        ("x", 1, "a b c d e", 7),
        ("x", 1, "a b c d e", 7),
        ("y", 2, "a b c d", 8),
        ("z", 3, "a b c", None),
        (None, 4, None, 0),
        (None, 5, None, 0),
        ("n", None, "a b c d e", 0),
        ("n", None, "a b c d e", 0),
    ]
    docs = table(spark, "kept string, doc_id long, text string, count int", rows)
    # Jaccard similarity is exactly 0.8 between docs 1 and 2, and 0.75 between docs 2 and 3.
    assert_rows(NearDuplicateDetector(shingle_words=1).drop(docs), [rows[0], *rows[3:]])


def test_drop_with_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(n % 5, f"text number {n % 10}", f"note {n}") for n in range(40)]
    schema = "doc_id long, text string, row string"
    deduplicated = (
        NearDuplicateDetector().drop(table(spark, schema, rows, partitions=1)).collect()
    )
    assert sorted(row.doc_id for row in deduplicated) == [0, 1, 2, 3, 4]
    assert_rows(
        NearDuplicateDetector().drop(table(spark, schema, rows[::-1], partitions=1)),
        deduplicated,
    )


def test_pair_is_verified_only_against_pivot_and_in_first_matching_band(spark):
    rng = Random(3)
    n_pairs = spark.sparkContext.accumulator(0)

    class PairCountingDetector(NearDuplicateDetector):
        def _confirm(self, rows, pairs):
            pairs = list(pairs)
            n_pairs.add(sum(len(lefts) for lefts, _ in pairs))
            return super()._confirm(rows, pairs)

    # Every pair has Jaccard similarity 0.78: it passes the prefilter but fails exact verification.
    shared_prefix = generate_random_words(rng, 78)
    texts = [
        " ".join(shared_prefix + generate_random_words(rng, 11)) for _ in range(12)
    ]
    assert_rows(
        PairCountingDetector(shingle_words=1).find(documents(spark, texts)),
        brute_force_duplicates(texts, 1),
    )
    assert math.comb(12, 2) <= n_pairs.value <= 2 * math.comb(12, 2)


def test_duplicate_id_merges_components_of_all_its_texts(spark):
    rng, texts = Random(4), make_texts_near_threshold()
    texts = [*texts, *rng.sample(texts, 20), None, ""]
    ids = [rng.randrange(n) if n % 8 == 7 else n for n in range(len(texts))]
    text_groups = brute_force_duplicates(texts, 2)
    roots = smallest_reachable(
        ids, [(ids[n], ids[root]) for n, _, root, _ in text_groups]
    )
    expected = [
        (ids[n], size, roots[ids[n]], ids[n] == roots[ids[n]])
        for n, size, *_ in text_groups
    ]
    docs = table(
        spark, "doc_id long, text string", [*zip(ids, texts), (None, "a b")] * 2
    )
    assert_rows(
        NearDuplicateDetector(shingle_words=2).find(docs),
        [*expected, (None, 1, None, True)] * 2,
    )


def test_empty_input_returns_no_groups(spark):
    assert NearDuplicateDetector().find(documents(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(500, 600)),
        (7, 7),
        (500, 999),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    with ScratchDirectory(spark) as scratch:
        components_df = connected_components(
            table(spark, "a long, b long", edges), scratch
        )
        assert_rows(
            components_df, [pair for pair in roots.items() if pair[0] != pair[1]]
        )


def test_drop_singleton_buckets_counts_duplicate_and_null_ids_and_skips_null_bucket(
    spark, either_plan
):
    edge_cases = [(1, 5), (2, 5), (2, 5), (3, None), (3, -4), (None, 6), (None, 7)]
    entries = table(
        spark, "bucket long, id long", edge_cases + [(9, n) for n in range(3, 203)]
    )
    expected = [(2, 5, 5, 2), (2, 5, 5, 2), (3, None, -4, 2), (3, -4, -4, 2)]
    with ScratchDirectory(spark) as scratch:
        members = tiles.drop_singleton_buckets(entries, scratch)
        assert_rows(members, expected + [(9, n, 3, 200) for n in range(3, 203)])
        assert tiles.drop_singleton_buckets(entries.limit(0), scratch).isEmpty()


def test_entries_are_shuffled_once_and_hot_buckets_skip_the_shuffle(
    spark, small_hot_keys, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 100)
    entries = spark.range(30_000).selectExpr("least(id div 2, 10000) AS bucket", "id")
    no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, ScratchDirectory(spark) as scratch:
        stages = collect_stage_metrics(
            spark, lambda: tiles.drop_singleton_buckets(entries, scratch)
        )
    assert 20_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 30_000


def test_bucket_of_known_duplicates_has_bounded_tiles_and_linear_row_count(spark):
    members = spark.range(20_000).selectExpr(
        "0L AS bucket", "id", "1 AS weight", "if(id < 3, id, 3) AS group"
    )
    with ScratchDirectory(spark) as scratch:
        tiles_df = tiles.build_bucket_tiles(
            members, tiles.find_multi_group_buckets(members, scratch), 200
        )
        sizes = [
            row["count"]
            for row in tiles_df.groupBy("low_block", "high_block").count().collect()
        ]
    assert max(sizes) < 300 and sum(sizes) < 21_000


def make_random_sketches(rng, sizes):
    return [np.sort(rng.integers(0, 2**64, size, dtype=np.uint64)) for size in sizes]


def test_register_encodes_leading_zeros_and_mantissa():
    bucket_5_hashes = np.array(
        [5 << 56 | 0b000_1_1010000001 << 42, 5 << 56 | 1 << 55], np.uint64
    )
    registers = hyperminhash.compute_sketches([bucket_5_hashes])[0]
    assert registers[5] == 4 << 10 | 0b1010000001 and np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = hyperminhash.compute_sketches(
        make_random_sketches(np.random.default_rng(0), [3000] * 400)
    )
    observed = (registers[:200, None] == registers[None, 200:]).sum(axis=2).mean()
    sizes = np.array([3000])
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes)[0], rel=0.1
    )


@pytest.mark.parametrize("union", [10, 50, 300, 3000])
def test_pairs_at_threshold_share_a_band_and_pass_prefilter(union):
    rng = np.random.default_rng(union)
    n_exclusive = union // 10
    hash_sets = [
        rng.permutation(hashes) for hashes in make_random_sketches(rng, [union] * 2000)
    ]
    left = hyperminhash.compute_sketches(
        [np.sort(hashes[n_exclusive:]) for hashes in hash_sets]
    )
    right = hyperminhash.compute_sketches(
        [np.sort(hashes[:-n_exclusive]) for hashes in hash_sets]
    )
    sizes = np.full(2000, union - n_exclusive)
    band_width = hyperminhash.choose_band_width(0.8, 1e-5)
    band_matches = hyperminhash.band_keys(left, band_width) == hyperminhash.band_keys(
        right, band_width
    )
    assert band_matches.any(axis=1).all()
    assert hyperminhash.may_reach_threshold(0.8, left, right, sizes, sizes).all()
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)


def test_shingle_hashes_are_sensitive_to_word_order():
    assert len(shingle_hashes(b"a b a b", 2)) == 2 and len(shingle_hashes(b" ", 5)) == 0
