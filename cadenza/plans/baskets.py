"""What customers buy together: track reach, co-purchased track pairs and related artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.overlap import most_similar_sets
from cadenza.operators.pairs import top_cooccurring_pairs
from cadenza.operators.relational import top_k
from cadenza.plans.common import unique_invoices
from cadenza.sources.store import read_tables

# ---------------------------------------------------------------- track_reach


def track_buyers(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (TrackId, CustomerId) pairs of lines matched to their invoice."""
    baskets = lines.select("InvoiceId", "TrackId").distinct()
    return (
        baskets.join(unique_invoices(invoices, "CustomerId"), "InvoiceId")
        .select("TrackId", "CustomerId")
        .distinct()
    )


def track_reach(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """The k known tracks bought by the most distinct customers."""
    reach = track_buyers(lines, invoices).groupBy("TrackId").agg(F.count(F.lit(1)).alias("buyer_count"))
    named = reach.join(tracks.select("TrackId", F.col("Name").alias("track_name")), "TrackId")
    best = top_k(named, [F.col("buyer_count").desc(), F.col("TrackId").asc()], k)
    return best.select(F.col("TrackId").alias("track_id"), "track_name", "buyer_count")


TRACK_REACH_SQL = """
WITH b AS (SELECT DISTINCT l.TrackId, i.CustomerId
           FROM invoice_lines l JOIN (SELECT DISTINCT InvoiceId, CustomerId FROM invoices) i
           ON i.InvoiceId = l.InvoiceId)
SELECT t.TrackId AS track_id, t.Name AS track_name, COUNT(*) AS buyer_count
FROM b JOIN tracks t ON t.TrackId = b.TrackId
GROUP BY t.TrackId, t.Name
ORDER BY buyer_count DESC, track_id
LIMIT 10
"""


def track_reach_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks")
    return track_reach(t["invoice_lines"], t["invoices"], t["tracks"], k)


# ---------------------------------------------------------------- track_copurchase_pairs


def track_copurchase_pairs(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k track pairs found together on the most invoices; ties by track_a, then track_b.

    Exact: only tracks whose invoice count can reach the k-th best pair are
    paired (see cadenza.operators.pairs). Every invoice counts, bulk orders
    included; unknown tracks count as ids.
    """
    best = top_cooccurring_pairs(lines, "InvoiceId", "TrackId", k, "track_a", "track_b")
    return best.select("track_a", "track_b", F.col("pair_count").cast("bigint").alias("invoice_count"))


TRACK_COPURCHASE_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT InvoiceId, TrackId FROM invoice_lines)
SELECT x.TrackId AS track_a, y.TrackId AS track_b, COUNT(*) AS invoice_count
FROM b x JOIN b y ON x.InvoiceId = y.InvoiceId AND x.TrackId < y.TrackId
GROUP BY 1, 2
ORDER BY invoice_count DESC, track_a, track_b
LIMIT 100
"""


def track_copurchase_pairs_job(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return track_copurchase_pairs(read_tables(spark, base_dir, "invoice_lines")["invoice_lines"], k)


# ---------------------------------------------------------------- related_artists


def artist_buyers(lines: DataFrame, invoices: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Distinct (ArtistId, CustomerId) pairs of lines whose invoice, track, album and artist are known."""
    makers = tracks.select("TrackId", "AlbumId").join(albums.select("AlbumId", "ArtistId"), "AlbumId").join(artists.select("ArtistId"), "ArtistId")
    return track_buyers(lines, invoices).join(makers, "TrackId").select("ArtistId", "CustomerId").distinct()


def related_artists(
    lines: DataFrame, invoices: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """For each artist, the k others whose buyers overlap most with its own, ties by smaller ArtistId.

    Similarity is the number of customers who bought both by the number who bought at least one.
    Exact, bulk buyers included (see cadenza.operators.overlap). Artists of equal name stay apart.
    """
    buyers = artist_buyers(lines, invoices, tracks, albums, artists)
    best = most_similar_sets(buyers, k, min_shared)
    names = artists.select(F.col("ArtistId").alias("b"), F.col("Name").alias("related_artist_name"))
    return best.join(names, "b").select(
        F.col("a").alias("artist_id"), F.col("rank").alias("similarity_rank"), F.col("b").alias("related_artist_id"),
        "related_artist_name", F.col("shared").alias("shared_buyers"), "similarity",
    )


RELATED_ARTISTS_SQL = """
WITH b AS (SELECT DISTINCT al.ArtistId AS artist, i.CustomerId AS buyer
           FROM invoice_lines l JOIN invoices i ON i.InvoiceId = l.InvoiceId JOIN tracks t ON t.TrackId = l.TrackId
           JOIN albums al ON al.AlbumId = t.AlbumId JOIN artists ar ON ar.ArtistId = al.ArtistId),
n AS (SELECT artist, COUNT(*) AS n FROM b GROUP BY artist),
p AS (SELECT x.artist AS a, y.artist AS b, COUNT(*) AS shared
      FROM b x JOIN b y ON x.buyer = y.buyer AND x.artist <> y.artist GROUP BY 1, 2 HAVING COUNT(*) >= 2),
s AS (SELECT p.a, p.b, p.shared, p.shared / (na.n + nb.n - p.shared) AS similarity
      FROM p JOIN n na ON na.artist = p.a JOIN n nb ON nb.artist = p.b),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS place FROM s)
SELECT r.a AS artist_id, r.place AS similarity_rank, r.b AS related_artist_id, ar.Name AS related_artist_name,
       r.shared AS shared_buyers, r.similarity
FROM r JOIN artists ar ON ar.ArtistId = r.b WHERE r.place <= 10
"""


def related_artists_job(spark: SparkSession, base_dir: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    t = read_tables(spark, base_dir, "invoice_lines", "invoices", "tracks", "albums", "artists")
    return related_artists(t["invoice_lines"], t["invoices"], t["tracks"], t["albums"], t["artists"], k, min_shared)
