"""Laws that hold for any input: layout independence, fan-out sizes,
histogram totals, brute-force agreement of densities, ranks, positions
and samples, and the error bounds of the approximate queries."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake import queries as q
from grantlake.operators.distributions import equal_width_histogram, gaussian_density
from grantlake.operators.ranking import competition_rank, global_position, sample_exact
from grantlake.plans import analytics as A
from grantlake.plans.tables import PatentTables, read_raw_feeds
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_clean_tables_do_not_depend_on_layout(spark, odd):
    raw = read_raw_feeds(spark, odd)
    one = PatentTables({k: v.coalesce(1) for k, v in raw.items()})
    many = PatentTables({k: v.repartition(7).sortWithinPartitions(F.rand(3)) for k, v in raw.items()})
    for name in ("locations", "patents", "inventors", "companies", "relationships"):
        assert as_bag(one.clean()[name].collect()) == as_bag(many.clean()[name].collect()), name


def test_bridge_size_is_sum_of_m_times_n(spark, odd):
    t = PatentTables.from_folder(spark, odd)
    m = t.inventor_pairs.groupBy("patent_id").count().withColumnRenamed("count", "m")
    n = t.company_pairs.groupBy("patent_id").count().withColumnRenamed("count", "n")
    expected = m.join(n, "patent_id").agg(F.sum(F.col("m") * F.col("n"))).first()[0]
    assert t.relationships.count() == expected
    assert t.relationships.distinct().count() == expected


def test_pair_counts_equal_bridge_counts(spark, odd):
    t = PatentTables.from_folder(spark, odd)
    fast = A.inventor_patent_counts(t.inventor_pairs, t.company_pairs)
    slow = A.patent_counts_from_bridge(t.relationships, "inventor_id")
    assert as_bag(fast.collect()) == as_bag(slow.collect())
    fast_c = A.country_patents(t.inventor_pairs, t.company_pairs, t.inventors)
    slow_c = A.country_patents_from_bridge(t.relationships, t.inventors)
    assert as_bag(fast_c.collect()) == as_bag(slow_c.collect())


def test_repeat_inventors_is_top_inventors_filtered(spark, odd):
    top = [tuple(r) for r in q.top_inventors(spark, odd, 10).collect()]
    rep = [tuple(r) for r in q.repeat_inventors(spark, odd, 10).collect()]
    assert rep[: len([t for t in top if t[1] >= 2])] == [t for t in top if t[1] >= 2]


def test_inventor_ranking_matches_top_inventors(spark, odd):
    ranked = [(r.inventor_name, r.patent_count) for r in q.inventor_ranking(spark, odd, 10).collect()]
    top = [tuple(r) for r in q.top_inventors(spark, odd, 10).collect()]
    assert ranked == top


def _lengths(spark, folder):
    return [r.abstract_length for r in q.abstract_lengths(spark, folder).collect()]


def test_histogram_against_numpy(spark, small):
    xs = np.array(_lengths(spark, small), dtype=float)
    hist = q.length_histogram(spark, small).orderBy("bin").collect()
    counts, edges = np.histogram(xs, bins=50)
    assert [r.n for r in hist] == list(counts)
    assert sum(r.n for r in hist) == len(xs)
    assert np.allclose([r.bin_start for r in hist], edges[:-1])


def test_histogram_of_constant_and_empty_input(spark):
    const = spark.createDataFrame([(7,)] * 5, "v int")
    rows = equal_width_histogram(const, "v").orderBy("bin").collect()
    assert len(rows) == 50 and sum(r.n for r in rows) == 5
    assert rows[0].bin_start == 6.5 and rows[-1].bin_end == pytest.approx(7.5)
    assert rows[25].n == 5
    empty = spark.createDataFrame([], "v int")
    assert equal_width_histogram(empty, "v").count() == 0


def test_density_against_brute_force(spark, small):
    xs = np.array(_lengths(spark, small), dtype=float)
    got = q.length_density(spark, small).orderBy("point").collect()
    n, s = len(xs), xs.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(xs.min(), xs.max(), 200)
    dens = np.exp(-(((grid[:, None] - xs[None, :]) / h) ** 2) / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in got], grid)
    assert np.allclose([r.density for r in got], dens, rtol=1e-9, atol=1e-15)
    width = (xs.max() - xs.min()) / 50
    assert np.allclose([r.scaled for r in got], dens * n * width, rtol=1e-9)


def test_density_needs_spread(spark):
    const = spark.createDataFrame([(3,)] * 4, "v int")
    assert gaussian_density(const, "v").count() == 0
    single = spark.createDataFrame([(3,)], "v int")
    assert gaussian_density(single, "v").count() == 0


def test_competition_rank_against_brute_force(spark):
    vals = [5, 3, 3, 9, 1, 3, 9, 0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    got = {r.id: r.rank for r in competition_rank(df, "v", "rank").collect()}
    for i, v in enumerate(vals):
        assert got[i] == 1 + sum(1 for w in vals if w > v)


def test_global_position_is_a_total_order(spark):
    # Made-up keys with ties broken by id and null years first.
    rows = [(f"p{i:03d}", None if i % 11 == 0 else 1990 + i % 7) for i in range(300)]
    df = spark.createDataFrame(rows, "patent_id string, year int").repartition(5)
    got = global_position(df, [F.col("year").asc_nulls_first(), "patent_id"], "pos", partitions=4)
    got = sorted((r.pos, r.patent_id) for r in got.collect())
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    assert [p for p, _ in got] == list(range(1, 301))
    assert [i for _, i in got] == [r[0] for r in want]


def test_sample_is_exact_repeatable_and_layout_free(spark, small):
    lengths = q.abstract_lengths(spark, small)
    n = lengths.count()
    a = sample_exact(lengths, 50, 42, "patent_id").collect()
    b = sample_exact(lengths.repartition(3), 50, 42, "patent_id").collect()
    assert len(a) == 50 and sorted(a) == sorted(b)
    assert len({r.patent_id for r in a}) == 50
    assert sample_exact(lengths, 10 * n, 42, "patent_id").count() == n
    c = sample_exact(lengths, 50, 7, "patent_id").collect()
    assert sorted(a) != sorted(c)


def test_approximate_counts_within_five_percent(spark, odd):
    exact = {r.country: r.patent_count for r in q.top_countries(spark, odd).collect()}
    approx = {r.country: r.patent_count for r in q.approx_country_counts(spark, odd).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v
    leaders = q.approx_company_leaders(spark, odd).collect()
    exact_c = {r.company_id: r.patent_count for r in q.rank_by(spark, odd).collect()}
    fifteenth = sorted(exact_c.values(), reverse=True)[min(14, len(exact_c) - 1)]
    ids = {r.company_id for r in leaders}
    assert all(c in ids for c, v in exact_c.items() if v > 1.1 * fifteenth)


def test_quantiles_within_rank_tolerance(spark, odd):
    xs = sorted(_lengths(spark, odd))
    n = len(xs)
    for r in q.approx_length_quantiles(spark, odd).collect():
        lo = xs.index(r.length) + 1
        hi = n - xs[::-1].index(r.length)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_join_details_from_pairs_equals_the_bridge_join(spark, odd):
    t = PatentTables.from_folder(spark, odd)
    for limit in (1, 7, 100, 100000):
        fast = A.join_details_from_pairs(
            t.inventor_pairs, t.company_pairs, t.patent_records, t.inventors, t.companies, limit
        )
        slow = A.join_details(t.relationships, t.patent_records, t.inventors, t.companies, limit)
        assert [tuple(r) for r in fast.collect()] == [tuple(r) for r in slow.collect()]


def test_bridge_row_count(spark, odd):
    t = PatentTables.from_folder(spark, odd)
    assert A.bridge_row_count(t.inventor_pairs, t.company_pairs).first().value == t.relationships.count()


def test_sample_is_unbiased(spark, odd):
    lengths = q.abstract_lengths(spark, odd)
    pop = np.array([r.abstract_length for r in lengths.collect()], dtype=float)
    for seed in (1, 42, 99):
        got = np.array(
            [r.abstract_length for r in sample_exact(lengths, 400, seed, "patent_id").collect()],
            dtype=float,
        )
        # Sampling without replacement: standard error with finite-population correction.
        se = pop.std() / math.sqrt(len(got)) * math.sqrt((len(pop) - len(got)) / (len(pop) - 1))
        assert abs(got.mean() - pop.mean()) < 4 * se
        assert abs((got == 0).mean() - (pop == 0).mean()) < 0.05
