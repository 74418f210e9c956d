"""Sales reports against their equivalent SQL, on clean and on dirty tables."""

import pytest

from cadenza.plans import sales
from oracle import assert_same_rows, run_sql

CASES = [
    ("revenue_by_country", sales.revenue_by_country_job, sales.REVENUE_BY_COUNTRY_SQL, True),
    ("top_countries_by_customers", sales.top_countries_by_customers_job, sales.TOP_COUNTRIES_BY_CUSTOMERS_SQL, True),
    ("top_tracks", sales.top_tracks_job, sales.TOP_TRACKS_SQL, True),
    ("top_tracks_by_name", sales.top_tracks_by_name_job, sales.TOP_TRACKS_BY_NAME_SQL, True),
    ("top_tracks_chart_data", sales.top_tracks_chart_data_job, sales.TOP_TRACKS_CHART_DATA_SQL, True),
    ("top_customers", sales.top_customers_job, sales.TOP_CUSTOMERS_SQL, True),
    ("top_genres", sales.top_genres_job, sales.TOP_GENRES_SQL, True),
    ("revenue_by_artist", sales.revenue_by_artist_job, sales.REVENUE_BY_ARTIST_SQL, False),
    ("revenue_by_album", sales.revenue_by_album_job, sales.REVENUE_BY_ALBUM_SQL, False),
    ("revenue_by_media_type", sales.revenue_by_media_type_job, sales.REVENUE_BY_MEDIA_TYPE_SQL, False),
    ("revenue_by_support_rep", sales.revenue_by_support_rep_job, sales.REVENUE_BY_SUPPORT_REP_SQL, False),
    ("genre_revenue_by_country", sales.genre_revenue_by_country_job, sales.GENRE_REVENUE_BY_COUNTRY_SQL, False),
    ("top_genre_per_country", sales.top_genre_per_country_job, sales.TOP_GENRE_PER_COUNTRY_SQL, False),
    ("top_track_per_genre", sales.top_track_per_genre_job, sales.TOP_TRACK_PER_GENRE_SQL, False),
    ("top_artists_per_country", sales.top_artists_per_country_job, sales.TOP_ARTISTS_PER_COUNTRY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, name, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), run_sql(base, sql), ordered=ordered)
