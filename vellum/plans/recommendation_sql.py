"""Check SQL (DuckDB dialect) for the exact jobs of :mod:`vellum.plans.recommendation`.

Statements read ``user_ratings``, ``movie_catalog`` and ``genre_codes`` by name and compute
what the matching job returns, with every pair scored in full; tests compare both.
"""

_CLEAN = """
valid AS (
  SELECT * FROM user_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1.0 AND 5.0
),
ranked AS (
  SELECT user_id, movie_id, rating, timezone('UTC', rated_at) AS rated_at,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_events
  FROM valid
),
clean AS (SELECT user_id, movie_id, rating, rated_at, n_events FROM ranked WHERE rn = 1),
catalog AS (SELECT DISTINCT ON (movie_id) movie_id, title, genre_flags FROM movie_catalog),
titles AS (SELECT movie_id, title FROM catalog)"""

# Genre vectors as wide as the dictionary, and mean-centered user taste vectors.
_FACTORS = _CLEAN + """,
width AS (SELECT max(genre_index) + 1 AS w FROM genre_codes WHERE genre <> '' AND genre_index IS NOT NULL),
movies AS (
  SELECT movie_id AS id,
         list_transform(range(0, width.w),
                        lambda i: CASE WHEN coalesce(string_split(genre_flags, '|')[i + 1], '') = '1' THEN 1.0 ELSE 0.0 END) AS f
  FROM catalog CROSS JOIN width
),
joined AS (SELECT c.user_id, c.rating, m.f FROM clean c LEFT JOIN movies m ON m.id = c.movie_id),
cells AS (SELECT user_id, rating, unnest(f) AS x, unnest(range(0, len(f))) AS i FROM joined WHERE f IS NOT NULL),
sums AS (SELECT user_id, i, sum((rating - 3) * x) AS sx FROM cells GROUP BY user_id, i),
counts AS (SELECT user_id, count(f) AS n FROM joined GROUP BY user_id),
users AS (
  SELECT c.user_id AS id,
         CASE WHEN c.n = 0 THEN list_transform(range(0, width.w), lambda i: 0.0)
              ELSE (SELECT list(s.sx / c.n ORDER BY s.i) FROM sums s WHERE s.user_id = c.user_id) END AS f
  FROM counts c CROSS JOIN width
),
scores AS (
  SELECT u.id AS user_id, m.id AS movie_id, list_inner_product(u.f, m.f) AS score,
         row_number() OVER (PARTITION BY u.id ORDER BY round(list_inner_product(u.f, m.f), 9) DESC, m.id) AS rank
  FROM users u CROSS JOIN movies m
),
recs AS (SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM scores WHERE rank <= 10),
norms AS (SELECT id, f, sqrt(list_inner_product(f, f)) AS n FROM movies)"""

CLEAN_RATINGS_SQL = f"""
WITH {_CLEAN}
SELECT user_id, movie_id, rating, rated_at, n_events FROM clean
"""

READ_GENRE_CODES_SQL = """
SELECT genre, CAST(genre_index AS INTEGER) AS genre_index FROM genre_codes WHERE genre <> ''
"""

LOAD_MOVIE_CATALOG_SQL = f"""
WITH {_CLEAN},
dict AS (SELECT genre, genre_index FROM genre_codes WHERE genre <> '' AND genre_index IS NOT NULL),
flags AS (
  SELECT movie_id, unnest(string_split(genre_flags, '|')) AS flag,
         unnest(range(0, len(string_split(genre_flags, '|')))) AS pos
  FROM catalog
),
named AS (
  SELECT f.movie_id, list(d.genre ORDER BY f.pos) AS genres
  FROM flags f JOIN dict d ON d.genre_index = f.pos WHERE f.flag = '1' GROUP BY f.movie_id
)
SELECT c.movie_id, c.title, coalesce(n.genres, CAST([] AS VARCHAR[])) AS genres
FROM catalog c LEFT JOIN named n USING (movie_id)
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_CLEAN}
SELECT user_id,
       CASE WHEN ('0x' || substr(md5('123:' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 < 0.6
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT user_id FROM clean)
"""

RATINGS_OF_USERS_SQL = f"""
WITH {_CLEAN}
SELECT c.user_id, c.movie_id, c.rating, t.title
FROM clean c LEFT JOIN titles t USING (movie_id) WHERE c.user_id IN (1, 7)
"""

TOP_RATED_TITLES_SQL = f"""
WITH {_CLEAN},
ranked_titles AS (
  SELECT user_id, movie_id, rating, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank
  FROM clean
)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.rating, t.title
FROM ranked_titles r LEFT JOIN titles t USING (movie_id) WHERE r.rank <= 10
"""

GENRE_TASTE_FACTORS_SQL = f"""
WITH {_FACTORS}
SELECT 'user' AS kind, id, f AS features FROM users
UNION ALL
SELECT 'movie' AS kind, id, f AS features FROM movies
"""

PREDICT_RATINGS_GIVEN_FACTORS_SQL = f"""
WITH {_FACTORS}
SELECT c.user_id, c.movie_id, c.rating, list_inner_product(u.f, m.f) AS predicted
FROM clean c JOIN users u ON u.id = c.user_id JOIN movies m ON m.id = c.movie_id
"""

RATING_ERRORS_GIVEN_FACTORS_SQL = f"""
WITH {_FACTORS},
pairs AS (
  SELECT c.rating, list_inner_product(u.f, m.f) AS predicted
  FROM clean c JOIN users u ON u.id = c.user_id JOIN movies m ON m.id = c.movie_id
)
SELECT count(*) AS n_pairs, avg((rating - predicted) ^ 2) AS mse, sqrt(avg((rating - predicted) ^ 2)) AS rmse FROM pairs
"""

RATING_ERRORS_BY_USER_SQL = f"""
WITH {_FACTORS},
pairs AS (
  SELECT c.user_id, list_inner_product(u.f, m.f) - c.rating AS excess
  FROM clean c JOIN users u ON u.id = c.user_id JOIN movies m ON m.id = c.movie_id
)
SELECT user_id, count(*) AS n_pairs, avg(excess ^ 2) AS mse, avg(excess) AS mean_excess FROM pairs GROUP BY user_id
"""

RECOMMEND_TOP_K_GIVEN_FACTORS_SQL = f"""
WITH {_FACTORS}
SELECT user_id, rank, movie_id, score FROM recs
"""

AVERAGE_PRECISION_AT_K_SQL = f"""
WITH {_FACTORS},
hits AS (
  SELECT r.user_id, r.rank, CASE WHEN c.movie_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM recs r LEFT JOIN clean c ON c.user_id = r.user_id AND c.movie_id = r.movie_id
),
running AS (
  SELECT user_id, rank, hit, sum(hit) OVER (PARTITION BY user_id ORDER BY rank) AS so_far FROM hits
),
gains AS (SELECT user_id, sum(hit * so_far / rank) AS g FROM running GROUP BY user_id),
sizes AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)
SELECT s.user_id, CASE WHEN s.n = 0 THEN 1.0 ELSE coalesce(g.g, 0.0) / least(s.n, 10) END AS ap
FROM sizes s LEFT JOIN gains g USING (user_id)
"""

RECOMMENDATION_HITS_SQL = f"""
WITH {_FACTORS}
SELECT r.user_id, r.movie_id, r.rank, c.rating FROM recs r JOIN clean c USING (user_id, movie_id)
"""

COSINE_TO_PROBE_SQL = f"""
WITH {_FACTORS},
probe AS (SELECT f AS pf, n AS pn FROM norms WHERE id = 3)
SELECT m.id AS movie_id,
       CASE WHEN m.n > 0 AND p.pn > 0 THEN list_inner_product(m.f, p.pf) / (m.n * p.pn) END AS cosine
FROM norms m LEFT JOIN probe p ON TRUE
"""

SIMILAR_MOVIES_SQL = f"""
WITH {_FACTORS},
probes AS (SELECT id AS probe_id, f AS pf, n AS pn FROM norms WHERE id IN (3, 7) AND n > 0),
scored AS (
  SELECT p.probe_id, m.id AS movie_id, list_inner_product(m.f, p.pf) / (m.n * p.pn) AS cosine
  FROM probes p JOIN norms m ON m.id <> p.probe_id AND m.n > 0
),
nearest AS (
  SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY round(cosine, 9) DESC, movie_id) AS rank FROM scored
)
SELECT probe_id, CAST(rank AS INTEGER) AS rank, movie_id, cosine FROM nearest WHERE rank <= 10
"""

UPSERT_RATING_BATCHES_SQL = """
WITH valid AS (
  SELECT * FROM user_ratings
  WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1.0 AND 5.0
),
ranked AS (
  SELECT user_id, movie_id, rating, timezone('UTC', rated_at) AS rated_at, timezone('UTC', loaded_at) AS last_loaded_at,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC, loaded_at ASC) AS rn
  FROM valid
)
SELECT user_id, movie_id, rating, rated_at, last_loaded_at FROM ranked WHERE rn = 1
"""
