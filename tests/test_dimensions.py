"""Cross-delivery dimensions agree with their reference SQL; sketches stay within their error bounds."""

import math
from collections import defaultdict

import pytest

from feedloom.plans import dimensions as D
from feedloom.plans import reference_sql as Q
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (D.team_league_membership, Q.TEAM_LEAGUE_MEMBERSHIP_SQL),
    (D.multi_league_teams, Q.MULTI_LEAGUE_TEAMS_SQL),
    (D.shared_venues, Q.SHARED_VENUES_SQL),
    (D.teams_without_venue, Q.TEAMS_WITHOUT_VENUE_SQL),
    (D.venue_dimension_dedup, Q.VENUE_DIMENSION_DEDUP_SQL),
    (D.team_dimension_dedup, Q.TEAM_DIMENSION_DEDUP_SQL),
    (D.team_name_variants, Q.TEAM_NAME_VARIANTS_SQL),
    (D.country_league_counts, Q.COUNTRY_LEAGUE_COUNTS_SQL),
    (D.season_coverage_matrix, Q.SEASON_COVERAGE_MATRIX_SQL),
    (D.country_name_variants, Q.COUNTRY_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)


ENTRIES = f"WITH {Q._ALL_TEAM_ENTRIES} "


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_teams_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, exact = duck_rows(ENTRIES + f"SELECT {Q._str('e', '$.team.country')}, count(DISTINCT {Q._int('e', '$.team.id')}) "
                         "FROM te GROUP BY 1", base)
    got = {r["country"]: r["distinct_teams"] for r in D.approx_distinct_teams_per_country(spark, base).collect()}
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_capacity_quantiles_within_rank_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    _, rows = duck_rows(ENTRIES + f"""
        SELECT country, capacity FROM (
          SELECT {Q._str('e', '$.team.country')} AS country, {Q._int('e', '$.venue.id')} AS v,
                 {Q._int('e', '$.venue.capacity')} AS capacity,
                 row_number() OVER (PARTITION BY {Q._str('e', '$.team.country')}, {Q._int('e', '$.venue.id')}
                                    ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
          FROM te) WHERE rn = 1 AND country IS NOT NULL AND v IS NOT NULL AND capacity IS NOT NULL""", base)
    values = defaultdict(list)
    for country, cap in rows:
        values[country].append(cap)
    got = {r["country"]: r for r in D.approx_capacity_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for country, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[country]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[country][col]]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
