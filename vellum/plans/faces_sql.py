"""Check SQL (DuckDB dialect) for the file listing of :mod:`vellum.plans.faces`."""

SCAN_FACE_FILES_SQL = """
SELECT file_path,
       CASE WHEN len(string_split(file_path, '/')) >= 2 THEN string_split(file_path, '/')[-2] END AS person,
       string_split(file_path, '/')[-1] AS file_name,
       size_bytes,
       suffix(string_split(file_path, '/')[-1], '.png') AS is_png
FROM face_files
"""
