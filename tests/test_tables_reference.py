"""The five warehouse tables and the request list agree with their reference SQL."""

import pytest

from feedloom.plans import reference_sql as Q
from feedloom.plans import requests as R
from feedloom.plans import tables as T
from tests.conftest import assert_same_rows

CASES = [
    (R.covered_league_requests, Q.COVERED_LEAGUE_REQUESTS_SQL),
    (R.covered_league_fanout, Q.COVERED_LEAGUE_FANOUT_SQL),
    (T.leagues_table, Q.LEAGUES_TABLE_SQL),
    (T.countries_table, Q.COUNTRIES_TABLE_SQL),
    (T.teams_table, Q.TEAMS_TABLE_SQL),
    (T.venues_table, Q.VENUES_TABLE_SQL),
    (T.standings_table, Q.STANDINGS_TABLE_SQL),
    (T.standings_all_countries, Q.STANDINGS_ALL_COUNTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), sql, base)
