"""Check SQL (DuckDB dialect) for the exact page-record jobs of :mod:`vellum.plans.classification`.

Each statement reads the raw ``page_lines`` table by name and computes, from first
principles, what the matching job returns; tests run both and compare the rows.
"""

# Split lines: trim U+0000..U+0020 at both ends, skip empty lines, split on tab.
_SPLIT = r"""
trimmed AS (
  SELECT source_file, line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM page_lines
),
split AS (
  SELECT source_file, line_no, string_split(s, chr(9)) AS fields FROM trimmed WHERE length(s) > 0
),
unquoted AS (
  SELECT source_file, line_no, list_transform(fields, lambda x: replace(x, '"', '')) AS fields FROM split
)"""

# Valid record lines turned into typed records.
_RECORDS = _SPLIT + r""",
records AS (
  SELECT source_file, line_no,
         CAST(fields[2] AS BIGINT) AS url_id,
         fields[4] AS category,
         list_transform(fields[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS features,
         CAST(fields[27] AS DOUBLE) AS label
  FROM unquoted
  WHERE len(fields) = 27
    AND fields[1] <> 'url'
    AND regexp_full_match(fields[2], '[+-]?[0-9]+') AND TRY_CAST(fields[2] AS BIGINT) IS NOT NULL
    AND fields[27] IN ('0', '1')
    AND len(list_filter(fields[5:26],
            lambda x: NOT (x = '?' OR regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))) = 0
),
cells AS (
  SELECT source_file, line_no, label, unnest(features) AS x, unnest(range(0, len(features))) AS j FROM records
)"""

SPLIT_PAGE_FIELDS_SQL = f"""
WITH {_SPLIT}
SELECT source_file, line_no, fields, CAST(len(fields) AS INTEGER) AS n_fields FROM split
"""

STRIP_FIELD_QUOTES_SQL = f"""
WITH {_SPLIT}
SELECT source_file, line_no, fields FROM unquoted
"""

PARSE_PAGE_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT source_file, line_no, url_id, category, features, label FROM records
"""

CLAMP_NEGATIVE_FEATURES_SQL = f"""
WITH {_RECORDS}
SELECT source_file, line_no, label, list_transform(features, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS features
FROM records
"""

CATEGORY_INDEX_SQL = f"""
WITH {_RECORDS},
counts AS (SELECT category, count(*) AS n_records FROM records GROUP BY category)
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_index, n_records FROM counts
"""

ONE_HOT_FEATURES_SQL = f"""
WITH {_RECORDS},
numbering AS (
  SELECT category, row_number() OVER (ORDER BY category) - 1 AS idx FROM (SELECT DISTINCT category FROM records)
),
k AS (SELECT count(*) AS k FROM numbering)
SELECT r.source_file, r.line_no, r.label,
       list_concat(r.features, list_transform(range(0, k.k), lambda i: CASE WHEN i = n.idx THEN 1.0 ELSE 0.0 END)) AS features
FROM records r JOIN numbering n USING (category) CROSS JOIN k
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_RECORDS},
stats AS (SELECT j, avg(x) AS m, stddev_samp(x) AS s FROM cells GROUP BY j)
SELECT c.source_file, c.line_no, c.label,
       list(CASE WHEN st.s IS NULL OR st.s = 0 THEN 0.0 ELSE (c.x - st.m) / st.s END ORDER BY c.j) AS features
FROM cells c JOIN stats st USING (j)
GROUP BY c.source_file, c.line_no, c.label
"""

COLUMN_SUMMARY_SQL = f"""
WITH {_RECORDS}
SELECT CAST(j AS INTEGER) AS dim, count(*) AS n, min(x) AS min, max(x) AS max, avg(x) AS mean,
       CASE WHEN count(*) > 1 THEN var_samp(x) END AS variance,
       sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2, count(*) FILTER (WHERE x <> 0) AS nonzeros
FROM cells GROUP BY j
"""
