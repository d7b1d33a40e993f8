"""Check SQL (DuckDB dialect) for the given-centers jobs of :mod:`vellum.plans.clustering`.

Centers are the genre vectors of the five smallest catalog movie ids, numbered 0 to 4.
"""

from vellum.plans.recommendation_sql import _FACTORS

_ASSIGN = _FACTORS + """,
centers AS (SELECT row_number() OVER (ORDER BY id) - 1 AS cluster, f AS cf FROM (SELECT * FROM movies ORDER BY id LIMIT 5)),
dists AS (
  SELECT m.id AS movie_id, c.cluster,
         list_sum(list_transform(range(1, len(m.f) + 1), lambda i: (m.f[i] - c.cf[i]) * (m.f[i] - c.cf[i]))) AS d
  FROM movies m CROSS JOIN centers c
),
assigned AS (
  SELECT movie_id, cluster, d, row_number() OVER (PARTITION BY movie_id ORDER BY d, cluster) AS pick FROM dists
)"""

ASSIGN_CLUSTERS_GIVEN_CENTERS_SQL = f"""
WITH {_ASSIGN}
SELECT movie_id, CAST(cluster AS INTEGER) AS cluster, CAST(d AS DOUBLE) AS sq_distance FROM assigned WHERE pick = 1
"""

CLUSTER_COST_GIVEN_CENTERS_SQL = f"""
WITH {_ASSIGN}
SELECT count(*) AS n, CAST(sum(d) AS DOUBLE) AS cost FROM assigned WHERE pick = 1
"""
